"""Fragments for the reference SQL (DuckDB dialect) kept beside the queries."""


def iso_date(c: str) -> str:
    """'YYYY-MM-DD' text that is a real date, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"


def amount(c: str) -> str:
    """Decimal text rounded half up to cents, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END)"
    )


def integer(c: str) -> str:
    """Trimmed integer text as INTEGER, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def loose_date(c: str) -> str:
    """Year-month-day with 1- or 2-digit fields when it is a real date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"
    )


def iso_time_ok(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"
