"""What licences are called in titles, by SPDX identifier."""

from __future__ import annotations

NAMES = {
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD", "0BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache Software License 2.0",
                   "Apache 2.0", "Apache 2", "Apache v2"],
    "BSD-2-Clause": ["BSD 2-Clause", 'BSD 2-Clause "Simplified"', "Simplified BSD", "2-Clause BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", 'BSD 3-Clause "New" or "Revised"', "New BSD", "Revised BSD", "Modified BSD", "3-Clause BSD"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    "ISC": ["ISC"],
    "MIT": ["MIT", "Expat", "MIT (Expat)"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["The Unlicense", "Unlicense"],
    "Zlib": ["zlib"],
}


def titles(license: str) -> list[str]:
    """The titles that copies of a licence bear: its names with and without "License", an article and the identifier."""
    plain = [t for n in NAMES.get(license, []) for t in ([n] if "license" in n.lower() else [n, f"{n} License"])]
    return [f"{the}{t}{mark}" for t in plain for the in ("", "The ") for mark in ("", f" ({license})")]


def _creative_commons() -> dict[str, list[str]]:
    """The Creative Commons licences in all versions, each by its long and short name."""
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    names = {}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            long, short = "-".join(parts[p] for p in kind.split("-")), f"CC {kind} {version}"
            full = [f"{long} {version}{port}" for port in ("", " International", " Unported", " Generic")]
            full = [f"{maker}{n}" for n in full for maker in ("", "Creative Commons ")]
            names[f"CC-{kind}-{version}"] = [short, f"Creative Commons {kind} {version}", *full,
                                            *[f"{n} License ({short})" for n in full], *[f"{n} ({short})" for n in full]]
    return names


def _gnu() -> dict[str, list[str]]:
    """The GNU licences, each by its long and short name, with the ways to give the version and to allow later ones."""
    kinds = {"GPL": (["GNU General Public License"], ("1.0", "2.0", "3.0")),
             "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License"], ("2.0", "2.1", "3.0")),
             "AGPL": (["GNU Affero General Public License"], ("3.0",)),
             "GFDL": (["GNU Free Documentation License"], ("1.1", "1.2", "1.3"))}
    later = ("", " only", " or later", " or any later version", " or (at your option) any later version")
    names = {}
    for short, (long, versions) in kinds.items():
        for version in versions:
            numbers = [version, version.removesuffix(".0")]
            full = [f"{n} {v}{number}" for n in (*long, f"GNU {short}", short) for v in ("", "v", "version ") for number in numbers]
            names[f"{short}-{version}"] = [n + end for n in [*full, *[f"{short}v{number}" for number in numbers]] for end in later]
    return names


#: Further names that notices use; the texts of some of these licences don't come with this package.
NOTICE_NAMES = {
    **_creative_commons(), **_gnu(),
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL 2.0"],
    "OFL-1.1": ["SIL Open Font License 1.1", "SIL Open Font License, Version 1.1"],
}


def notices() -> list[tuple[str, str]]:
    """Each licence with the short notices that name it, one for each of its names."""
    found = []
    for license, names in [*NAMES.items(), *NOTICE_NAMES.items()]:
        ends = ("", "-only", "-or-later", "+") if license.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else ("",)
        found += [(license, f"SPDX-License-Identifier: {license}{end}") for end in ends]
        for name in [license, *names]:
            name = name.removeprefix("The ")
            found += [(license, f"{lead} {name}{end}") for lead in ("Licensed under", "License:") for end in ("", " License")]
    return found
