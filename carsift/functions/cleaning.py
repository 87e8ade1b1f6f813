"""Rules that parse matched text into typed values using native Spark SQL expressions."""

from dataclasses import dataclass

from carsift.functions.sql import literal, quoted

_WHITE_SPACE = r"[ \t\n\f\r]+"
_INTEGER = r"\A[+-]?[0-9]+\z"
# Allow at most 308 digits before the separator so the number cannot overflow a double.
_DECIMAL = r"\A[+-]?(0*[0-9]{1,308}([.,][0-9]*)?|[.,][0-9]+)\z"


def collapse_whitespace(text_sql: str) -> str:
    """Return SQL that collapses whitespace to single spaces and trims. Non-breaking spaces are preserved."""
    return f"trim(regexp_replace({text_sql}, {literal(_WHITE_SPACE)}, ' '))"


@dataclass(frozen=True)
class TextRule:
    """A string column built by joining all matches of ``field`` with spaces and removing ``delete``."""

    column: str
    field: str
    delete: str = ""

    def from_matches(self) -> str:
        """Return SQL that builds the value from the field's array of matches. An empty array yields ''."""
        return f"trim(replace(array_join({quoted(self.field)}, ' '), {literal(self.delete)}, ''))"


@dataclass(frozen=True)
class NumberRule:
    """A numeric column parsed from one match of ``field``.

    Attributes:
        match: zero-based index of the match to parse. An empty match does not fall through to the next.
        delete: a unit or placeholder; every occurrence is removed.
        word: zero-based index of the space-separated word to parse. Text without that word is malformed.
        of_words: treat the value as missing unless the text has exactly this many words.
        decimal: allow a decimal comma or point. Integers must fit in 32 bits.
    """

    column: str
    field: str
    match: int = 0
    delete: str = ""
    word: int | None = None
    of_words: int | None = None
    decimal: bool = False

    def matched_text(self) -> str:
        """Return SQL that selects the raw text from the field's array of matches."""
        return f"get({quoted(self.field)}, {self.match})"

    def from_matches(self) -> str:
        """Return SQL that parses the value from the field's array of matches."""
        return self.value(self.matched_text())

    def value(self, text_sql: str) -> str:
        """Return SQL that parses ``text_sql`` as a number, yielding null if it is missing, empty or malformed."""
        pattern = _DECIMAL if self.decimal else _INTEGER
        number_sql = f"regexp_extract({self.cleaned(text_sql)}, {literal(pattern)}, 0)"
        if self.decimal:
            return f"try_cast(nullif(replace({number_sql}, ',', '.'), '') AS DOUBLE)"
        return f"BIGINT(try_cast(nullif({number_sql}, '') AS INT))"

    def cleaned(self, text_sql: str) -> str:
        """Return SQL for the cleaned text to parse, which is empty or null if the input has no value."""
        stripped_sql = (
            f"replace({text_sql}, {literal(self.delete)}, '')"
            if self.delete
            else text_sql
        )
        if self.word is None:
            return f"trim({stripped_sql})"
        words_sql = f"split({stripped_sql}, ' ')"
        word_sql = f"get({words_sql}, {self.word})"
        if self.of_words is not None:
            return f"IF(size({words_sql}) = {self.of_words}, {word_sql}, '')"
        return f"IF({stripped_sql} <> '', coalesce({word_sql}, 'no such word'), '')"


ValueRule = TextRule | NumberRule
