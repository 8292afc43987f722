"""Quote and escape identifiers and literals for Spark column references and DDL."""

# Escape dollar signs because Spark substitutes ${...} variables even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column or table name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"
