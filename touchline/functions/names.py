"""Formatting and normalization of person and team names for display and matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def full_name(first_name: str, second_name: str, team: str) -> Column:
    """Format a name as 'First Second (TEAM)', or return null if any part is null."""
    return F.concat(first_name, F.lit(" "), second_name, F.lit(" ("), team, F.lit(")"))


def venue(was_home: str = "was_home") -> Column:
    """Return 'H' for a home match and 'A' otherwise."""
    return F.when(F.col(was_home), "H").otherwise("A")


def opponent_label(opponent: str, was_home: str = "was_home") -> Column:
    """Format the opponent as 'OPP (H)' or 'OPP (A)' using the team's own venue. Return null if the opponent is null."""
    return F.concat(opponent, F.lit(" ("), venue(was_home), F.lit(")"))


@F.arrow_udf(StringType())
def _decompose_unicode(texts: pa.Array) -> pa.Array:
    """Apply canonical Unicode decomposition (NFD), which Spark has no built-in function for."""
    return pc.utf8_normalize(texts, "NFD")


def normalize_name(name: Column) -> Column:
    """Normalize ``name`` for matching: strip accents, lowercase, and trim and collapse whitespace."""
    unaccented = F.lower(F.regexp_replace(_decompose_unicode(name), r"\p{M}", ""))
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


def remove_char_at(text: str, position: str) -> Column:
    """Remove the character at the 1-based ``position`` from ``text``. Position 0 leaves it unchanged."""
    return F.concat(
        F.left(text, F.col(position) - 1), F.substr(text, F.col(position) + 1)
    )
