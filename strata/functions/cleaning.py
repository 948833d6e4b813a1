"""Cleaning and labelling expressions.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation, and the same expression serves
batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text flags of the count feeds and their codes; any other text becomes NULL.
YES_NO_CODES = {"Yes": "Y", "No": "N"}

# Casualty gender and its code; any other text becomes NULL.
GENDER_CODES = {"Male": "M", "Female": "F"}

# Driver-gender label from the (male, female) flag codes, checked in this
# order; every other combination, NULLs included, is "Data Unavailable".
DRIVER_GENDER_LABELS = [(("Y", "N"), "M"), (("N", "Y"), "F"), (("Y", "Y"), "Both")]
DRIVER_GENDER_DEFAULT = "Data Unavailable"

# Leading crash factor: the first flag set, in this priority order.
FACTOR_PRIORITY = [
    ("involving_drink_driving", "Drink Driving"),
    ("involving_driver_speed", "Driver Speeding"),
    ("involving_fatigued_driver", "Fatigued Driver"),
    ("involving_defective_vehicle", "Defective Vehicle"),
]
FACTOR_DEFAULT = "Other Factors"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_band(col: Column | str) -> Column:
    """Age band text: delete ASCII lower-case letters, then turn each pair of
    spaces (scanned left to right) into one hyphen. No trimming; NULL stays
    NULL. ``17 to 24`` gives ``17-24``, ``75 and over`` gives ``75-``."""
    stripped = F.regexp_replace(_col(col), "[a-z]", "")
    return F.replace(stripped, F.lit("  "), F.lit("-"))


def recode(col: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map listed values exactly (case matters) to codes; anything else,
    NULL included, gives ``default``."""
    c = _col(col)
    expr = None
    for value, code in mapping.items():
        expr = F.when(c == value, code) if expr is None else expr.when(c == value, code)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def code_yes_no(col: Column | str) -> Column:
    """``Yes`` → ``Y``, ``No`` → ``N``, anything else NULL."""
    return recode(col, YES_NO_CODES)


def code_gender(col: Column | str) -> Column:
    """``Male`` → ``M``, ``Female`` → ``F``, anything else NULL."""
    return recode(col, GENDER_CODES)


def recode_flags(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Code several Yes/No flags in one projection.

    ``columns`` maps an input flag to its output name, or lists flags that
    keep their names.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    return df.withColumns({out: code_yes_no(src) for src, out in mapping.items()})


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label a row by the first true condition; NULL conditions are false."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(default)


def classify(columns: Sequence[Column | str], table: Sequence[tuple[Sequence[str], str]],
             default: str) -> Column:
    """Label a tuple of values by an exact lookup table, else ``default``."""
    cols = [_col(c) for c in columns]
    rules = []
    for values, label in table:
        condition = None
        for c, v in zip(cols, values):
            term = c == v
            condition = term if condition is None else condition & term
        rules.append((condition, label))
    return first_match(rules, default)


def driver_gender_label(male_code: Column | str, female_code: Column | str) -> Column:
    """``M``, ``F``, ``Both`` or ``Data Unavailable`` from coded driver flags."""
    return classify([male_code, female_code], DRIVER_GENDER_LABELS, DRIVER_GENDER_DEFAULT)


def leading_factor(flags: Sequence[Column | str] | None = None, set_value: str = "Y") -> Column:
    """The first crash factor whose flag equals ``set_value``, by priority.

    ``flags`` gives the four flag columns in priority order (drink, speed,
    fatigue, defect); by default the raw feed's column names.
    """
    names = list(flags) if flags is not None else [name for name, _ in FACTOR_PRIORITY]
    rules = [(_col(c) == set_value, label) for c, (_, label) in zip(names, FACTOR_PRIORITY)]
    return first_match(rules, FACTOR_DEFAULT)


def sum_selected(category: Column | str, measures: Mapping[str, Column | str]) -> Column:
    """Sum, per group, the measure that each row's category selects.

    Rows whose category is not listed contribute NULL, so a group made only of
    such rows sums to NULL.
    """
    c = _col(category)
    expr = None
    for value, measure in measures.items():
        m = _col(measure)
        expr = F.when(c == value, m) if expr is None else expr.when(c == value, m)
    return F.sum(expr)


def count_flag(flag: Column | str, weight: Column | str | None = None,
               set_value: str = "Y") -> Column:
    """Rows whose flag is set, or with a weight the sum of that weight; 0 if none."""
    is_set = _col(flag) == set_value
    if weight is None:
        return F.count_if(is_set)
    return F.coalesce(F.sum(F.when(is_set, _col(weight)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def lower_label(col: Column | str) -> Column:
    """Lower-case every letter (Unicode included) without trimming.

    Each letter is taken on its own: a capital sigma at the end of a word and a capital
    dotted I, which Spark lower-cases by context or into two characters, come first.
    """
    return F.lower(F.translate(_col(col), "\u03a3\u0130", "\u03c3i"))
