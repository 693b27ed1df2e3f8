"""String normalisation. Case conversion is ASCII-only, so locale-specific casing rules cannot affect key matching."""

from string import ascii_lowercase, ascii_uppercase


def ascii_upper(expr: str) -> str:
    """Convert only ASCII letters to upper case."""
    return f"if({_is_ascii(expr)}, upper({expr}), translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}'))"


def ascii_lower(expr: str) -> str:
    """Convert only ASCII letters to lower case."""
    return f"if({_is_ascii(expr)}, lower({expr}), translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}'))"


def normalise_id(expr: str) -> str:
    """Trim and upper-case a string ID for comparison, since POS systems use inconsistent padding and case."""
    return ascii_upper(f"trim({expr})")


def trim_columns(*columns: str) -> list[str]:
    """Return select expressions that trim each column, preserving its name."""
    return [f"trim({column}) AS {column}" for column in columns]


def _is_ascii(expr: str) -> str:
    """Check for an ASCII-only string, the common case, which can skip the much slower ``translate``."""
    return f"length({expr}) = octet_length({expr})"
