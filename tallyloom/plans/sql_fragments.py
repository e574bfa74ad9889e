"""DuckDB SQL fragments shared by each domain's ``sql`` module."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with NULL in a floating-point column."""
    return f"if(isnan({column}), NULL, {column})"


def table_with_nan_as_null(table: str, *columns: str) -> str:
    """Return a subquery over ``table`` that replaces NaN with NULL in the given columns."""
    return f"(SELECT * REPLACE ({', '.join(f'{nan_to_null(name)} AS {name}' for name in columns)}) FROM {table})"


def normalize_label_sql(column: str) -> str:
    """Return SQL that trims surrounding whitespace from a label and title-cases each run of letters."""
    stripped = f"regexp_replace({column}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
    runs = rf"regexp_extract_all({stripped}, '\p{{L}}+|\P{{L}}+')"
    title_cased = f"array_to_string(list_transform({runs}, lambda run: upper(run[1]) || lower(run[2:])), '')"
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({title_cased}, '') END"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, yielding NULL if it is invalid."""
    return rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') THEN try_cast({column} AS DATE) END"


def is_iqr_outlier_sql(column: str, q1: str = "q1", q3: str = "q3") -> str:
    """Return a SQL predicate for values more than 1.5 * IQR outside the quartiles, with a floating-point tolerance."""
    return f"({column} < {q1} - 1.5 * ({q3} - {q1}) - 1e-9 OR {column} > {q3} + 1.5 * ({q3} - {q1}) + 1e-9)"


def quartiles_sql(column: str, table: str) -> str:
    """Return a single-row subquery with the first and third quartiles of a column."""
    return f"(SELECT quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.75) AS q3 FROM {table})"
