"""Column expressions shared by the advisor, benchmark-run and census jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices of the cost model: per vCPU-second and per GB-second of RAM.
PRICE_PER_VCPU_SECOND = 1.461777E-5
PRICE_PER_GB_SECOND = 0.160513888888E-5

# Benchmark query names whose timings stand for each load type, and the
# average over the three.
LOADS = ("q64-v2.4", "q70-v2.4", "q82-v2.4", "Avg")

# Form labels of the advisor and the benchmark query each maps to; any other
# label (including 'I/O Heavy') maps to the I/O-heavy query.
LOAD_LABELS = {
    "Balanced": "Avg",
    "Network Shuffle Heavy": "q64-v2.4",
    "CPU Heavy": "q70-v2.4",
}
DEFAULT_LOAD = "q82-v2.4"
FORM_LOAD_LABELS = ("Balanced", "Network Shuffle Heavy", "CPU Heavy", "I/O Heavy")

# Data set sizes the advisor offers; results are measured at size 10 and
# scaled linearly (value x size / 10).
DATASET_SIZES = (10, 100, 1000, 10000)
BASE_SIZE = 10

# Form domain of the configuration grid.
INST_RANGE = (1, 4)
CORE_RANGE = (1, 3)
RAM_RANGE = (1, 3)

RUNTIME_KIND = "Runtime (seconds)"
COST_KIND = "Cost"


def config_price(inst: Column, core: Column, ram: Column,
                 ram_per_worker: bool = False) -> Column:
    """Price per second of a configuration. RAM is priced once, not per
    worker, unless ``ram_per_worker`` is set."""
    ram_units = ram * inst if ram_per_worker else ram
    return inst * core * F.lit(PRICE_PER_VCPU_SECOND) + ram_units * F.lit(PRICE_PER_GB_SECOND)


def scale_to_size(value: Column, size: Column) -> Column:
    """Linear scaling of a size-10 measurement to ``size``: value x size / 10."""
    return value * size / F.lit(BASE_SIZE)


def load_for_label(label: Column) -> Column:
    """Benchmark query standing for a form label; exact text match, anything
    else (other case, blanks, unknown, null) is the I/O-heavy query."""
    expr = F.when(label == F.lit("Balanced"), F.lit(LOAD_LABELS["Balanced"]))
    for text in ("Network Shuffle Heavy", "CPU Heavy"):
        expr = expr.when(label == F.lit(text), F.lit(LOAD_LABELS[text]))
    return expr.otherwise(F.lit(DEFAULT_LOAD))


def in_grid(inst: Column, core: Column, ram: Column) -> Column:
    return (inst.between(*INST_RANGE) & core.between(*CORE_RANGE)
            & ram.between(*RAM_RANGE))


def is_completed(status: Column) -> Column:
    """Run status 'completed' after trimming blanks, in any case."""
    return F.lower(F.trim(status)) == F.lit("completed")


def is_failed(status: Column) -> Column:
    """Run status 'FAILED' in any case."""
    return F.upper(status) == F.lit("FAILED")


def late_by_more_than(later: Column, earlier: Column, seconds: int) -> Column:
    """True when ``later`` is more than ``seconds`` after ``earlier``
    (time-zone independent: compares epoch microseconds)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(seconds * 1_000_000)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# A decimal-comma number: optional sign, digits, optionally a comma and digits.
DECIMAL_COMMA_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)?$"


def decimal_comma_to_double(text: Column) -> Column:
    """'523,41' -> 523.41; null when the text is not a decimal-comma number."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_COMMA_PATTERN),
                  F.regexp_replace(t, ",", ".").cast("double"))


def plain_number(value: Column) -> Column:
    """Text of a number with all its digits and no exponent: 12345678.0 for
    1.2345678E7, 0.000075 for 7.5E-5."""
    text = value.cast("string")
    part = [F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i) for i in range(1, 5)]
    sign, digits, power = part[0], F.concat(part[1], F.regexp_replace(part[2], "0+$", "")), part[3].cast("int")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(~text.contains("E"), text).when(power > 0, large).otherwise(small)
