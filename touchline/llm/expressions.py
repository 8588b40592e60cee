"""Built-in expressions on texts. Each takes time in proportion to its text, up to a sort."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import bind_once


def split_on_whitespace(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    # Splitting on one plain character needs no regular expression, which makes it several times faster.
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def alphanumeric_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), "")


def ascii_lower(word: Column) -> Column:
    """``word`` with A-Z lower-cased and all other characters kept."""
    slow = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (
        F.when(F.length(word) == F.octet_length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), slow)
        .otherwise(word)
    )


def replace_spans(text: Column, spans: Column, filler: str = "") -> Column:
    """``text`` with ``filler`` in place of each span: sorted, disjoint ``start`` and ``end`` byte offsets."""

    def gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.octet_length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.when(
        F.size(spans) > 0, F.array_join(bind_once(text.cast("binary"), gaps), filler)
    ).otherwise(text)
