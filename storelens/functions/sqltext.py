"""Small builders for the DuckDB reference SQL kept next to each report.

The reference SQL states what a report returns in plain SQL over the raw tables, so
tests can compare the Spark plan with an independent engine.  DuckDB divides decimals
in floating point, so ratios there use the same exact rule as the library: scale both
operands to whole numbers and round half away from zero with integer division.
"""

from __future__ import annotations


def exact_ratio_sql(numerator: str, denominator: str, digits: int, multiplier: int = 1) -> str:
    """DuckDB expression for ``round(multiplier * num / den, digits)``, half away from zero, as DOUBLE."""
    num = f"(({numerator}) * 10000)::HUGEINT"
    den = f"(({denominator}) * 10000)::HUGEINT"
    return (
        f"(CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 OR ({numerator}) IS NULL THEN NULL "
        f"ELSE (sign({num}) * sign({den}) * ((abs({num}) * {2 * multiplier * 10**digits} + abs({den})) "
        f"// (2 * abs({den}))))::DOUBLE / {10**digits} END)"
    )


def exact_mean_money_sql(total: str, count: str) -> str:
    """DuckDB expression for ``round(total / count, 2)`` as DECIMAL(38,2), half away from zero."""
    num = f"(({total}) * 100)::HUGEINT"
    return (
        f"(CASE WHEN ({count}) IS NULL OR ({count}) = 0 OR ({total}) IS NULL THEN NULL "
        f"ELSE (sign({num}) * ((abs({num}) * 2 + ({count})) // (2 * ({count}))))::DECIMAL(38,2) / 100 END)"
    )
