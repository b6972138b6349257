"""Rule-driven pay and tax reports, and keyed lookups against rate tables.

Lookups carry no join hint: Spark broadcasts a table that it knows to be small and shuffles a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.numbers import fixed_half_up
from tablekit.functions.text import WS_CLASS, java_split

# Deduction kinds and units of a biweekly pay rule.
DEDUCTION_KINDS = ("federal tax", "state tax", "insurance premiums", "retirement savings")
DEDUCTION_UNITS = ("percent", "dollars")

_W = WS_CLASS + "*"
_KIND = "(?:federal" + WS_CLASS + "+tax|state" + WS_CLASS + "+tax|insurance" + WS_CLASS + \
        "+premiums|retirement" + WS_CLASS + "+savings)"
_NUM = "-?[0-9]+(?:\\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
_UNIT = "(?:percent|dollars)"
_DED = f"{_KIND}{_W}{_NUM}{_W}{_UNIT}"
# The deductions are matched possessively ("*+"): without a way back, Java needs no stack for each of them.
RULE_PATTERN = f"^{_W}biweekly{_W}\\{{{_W}(?:{_DED}(?:{_W},{_W}{_DED})*+)?{_W}\\}}{_W}\\z"
DEDUCTION_PATTERN = f"({_KIND}){_W}({_NUM}){_W}({_UNIT})"


def lookup_or_default(df: DataFrame, dim: DataFrame, on: str, value: str, default, matched: str = "matched") -> DataFrame:
    """Attach ``value`` from ``dim`` by exact key; unknown keys get ``default``."""
    d = dim.select(F.col(on).alias("_tk_key"), F.col(value).alias("_tk_val"))
    j = df.join(d, F.col(on) == F.col("_tk_key"), "left")
    return (j.withColumn(matched, F.col("_tk_key").isNotNull())
            .withColumn(value, F.coalesce(F.col("_tk_val"), F.lit(default)))
            .drop("_tk_key", "_tk_val"))


def lookup_strict(df: DataFrame, dim: DataFrame, on: str, value: str, error: str = "is_error") -> DataFrame:
    """Attach ``value`` by exact key; a null or unknown key is flagged as an error row
    (``value`` null) instead of failing the whole job."""
    d = dim.select(F.col(on).alias("_tk_key"), F.col(value).alias("_tk_val"))
    j = df.join(d, F.col(on) == F.col("_tk_key"), "left")
    return (j.withColumn(error, F.col("_tk_key").isNull())
            .withColumn(value, F.col("_tk_val")).drop("_tk_key", "_tk_val"))


def sales_tax(sales: DataFrame, base_rate: float, holidays: Sequence[str] = (), store_extra: Column | None = None,
              amount: str = "amount", date: str = "date") -> DataFrame:
    """``amount * (base + store extra)``, or 0 on a tax-holiday month-day."""
    extra = store_extra if store_extra is not None else F.lit(0.0)
    md = F.date_format(F.col(date), "MM-dd")
    hol = md.isin(list(holidays)) if holidays else F.lit(False)
    return (sales.withColumn("holiday", hol)
            .withColumn("tax", F.when(F.col("holiday"), F.lit(0.0)).otherwise(F.col(amount) * (F.lit(base_rate) + extra))))


def rule_is_valid(rule: Column) -> Column:
    """Whole-string check of the biweekly deduction grammar; null is invalid."""
    return F.coalesce(rule.rlike(RULE_PATTERN), F.lit(False))


def deductions(rule: Column) -> Column:
    """The deductions of a pay rule as an array of ``kind, unit, amount``; null unless the rule is valid."""
    kinds, nums, units = (F.regexp_extract_all(rule, F.lit(DEDUCTION_PATTERN), i) for i in (1, 2, 3))
    parts = F.arrays_zip(kinds.alias("kind"), nums.alias("num"), units.alias("unit"))
    return F.when(rule_is_valid(rule), F.transform(parts, lambda d: F.struct(
        F.regexp_replace(d["kind"], WS_CLASS + "+", " ").alias("kind"), d["unit"].alias("unit"),
        d["num"].cast("double").alias("amount"))))


def extract_deductions(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Rule text to one row per deduction: keys, position, kind, unit, amount.

    Only valid rules contribute; an empty list gives no rows.
    """
    out = df.select(*keys, F.posexplode(deductions(F.col(col))).alias("position", "d"))
    return out.select(*keys, F.col("position").cast("int"), "d.kind", "d.unit", "d.amount")


def payroll(employees: DataFrame, rule: str, salary: str = "salary", periods: int = 26) -> DataFrame:
    """Per-period gross and net of each row from its own pay rule, without a shuffle.

    Percentages never compound: each is taken from the same gross. A rule without
    deductions leaves net = gross; an invalid one gives a null net.
    """
    def total(unit: str) -> Column:
        return F.aggregate("_tk_ded", F.lit(0.0), lambda sum_, d: sum_ + F.when(d["unit"] == unit, d["amount"]).otherwise(0.0))

    return (employees.withColumn("_tk_ded", deductions(F.col(rule)))
            .withColumns({"percent_total": total("percent"), "dollars_total": total("dollars"),
                          "gross": F.col(salary) / F.lit(periods)})
            .withColumn("net", F.col("gross") - F.col("gross") * F.col("percent_total") / 100.0 - F.col("dollars_total"))
            .drop("_tk_ded"))


def payroll_totals(pay: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total gross, net and deductions from unrounded values (0 for no rows)."""
    return pay.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("gross"), F.lit(0.0)).alias("total_gross"),
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("total_net"),
    ).withColumn("total_deductions", F.col("total_gross") - F.col("total_net"))


def weekly_payroll(df: DataFrame, salary: str = "salary", tax: str = "rate", insurance: str = "weekly_insurance") -> DataFrame:
    """``net = (1 - tax) * salary / 52 - insurance`` per employee."""
    return (df.withColumn("weekly_gross", F.col(salary) / 52.0)
            .withColumn("weekly_net", (F.lit(1.0) - F.col(tax)) * F.col(salary) / 52.0 - F.col(insurance)))


def staged_payroll(df: DataFrame, salary: str, stages: Sequence[tuple[str, float]], periods: int = 26) -> DataFrame:
    """Compounding stages applied in the given order to ``salary / periods``.

    Stage kinds: ``retirement`` and ``tax`` multiply by ``1 - rate``; ``insurance`` and
    ``final`` subtract dollars. Pre-tax stages must come before ``tax``.
    """
    seen_tax = False
    v = F.col(salary) / F.lit(periods)
    for kind, amount in stages:
        if kind in ("retirement", "insurance") and seen_tax:
            raise ValueError(f"pre-tax stage {kind!r} after tax")
        if kind in ("retirement", "tax"):
            v = v * (F.lit(1.0) - F.lit(amount))
        elif kind in ("insurance", "final"):
            v = v - F.lit(amount)
        else:
            raise ValueError(f"unknown stage {kind!r}")
        seen_tax = seen_tax or kind == "tax"
    return df.withColumn("gross", F.col(salary) / F.lit(periods)).withColumn("net", v)


def format_report(name: Column, gross: Column, net: Column, deductions: Column) -> Column:
    """``%-10s %6.2f  %5.2f  %5.2f`` with half-up rounding of each double's exact value."""
    return F.concat(F.format_string("%-10s", name), F.lit(" "),
                    fixed_half_up(gross, 2, 6), F.lit("  "), fixed_half_up(net, 2, 5), F.lit("  "),
                    fixed_half_up(deductions, 2, 5))


def read_payroll_records(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse payroll lines ``name, salary, federal %, state %, insurance $, retirement %``.

    Comment lines (optional white space then '#') are dropped. Other lines split at each
    comma plus surrounding white space (trailing empty fields dropped); a record needs
    exactly six fields with decimal numbers in the last five, else ``is_error``.
    """
    l = F.col(line)
    body = lines.filter(~l.rlike("^" + WS_CLASS + "*#"))
    fields = java_split(l, f"{WS_CLASS}*,{WS_CLASS}*")
    num_re = "^" + WS_CLASS + "*[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)" + WS_CLASS + "*\\z"
    nums = [F.try_element_at(F.col("_tk_f"), F.lit(i)) for i in range(2, 7)]
    ok = (F.size("_tk_f") == 6)
    for n in nums:
        ok = ok & F.coalesce(n.rlike(num_re), F.lit(False))
    trim = "^" + WS_CLASS + "+|" + WS_CLASS + "+\\z"
    parsed = [F.when(~F.col("is_error"), F.regexp_replace(n, trim, "").cast("double")) for n in nums]
    out = body.withColumn("_tk_f", fields).withColumn("is_error", ~ok)
    out = out.select(*[c for c in body.columns], "is_error",
                     F.when(~F.col("is_error"), F.col("_tk_f")[0]).alias("name"),
                     parsed[0].alias("salary"), parsed[1].alias("federal_pct"), parsed[2].alias("state_pct"),
                     parsed[3].alias("insurance"), parsed[4].alias("retirement_pct"))
    gross = F.col("salary") / 26.0
    return (out.withColumn("gross", gross)
            .withColumn("net", F.col("gross") - F.col("gross") * (F.col("federal_pct") + F.col("state_pct")
                                                                 + F.col("retirement_pct")) / 100.0 - F.col("insurance"))
            .withColumn("deductions", F.col("gross") - F.col("net")))
