"""Spark SQL quoting for identifiers and string literals that come from file headers."""


def identifier(name: str) -> str:
    """Quote a column or table name, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
