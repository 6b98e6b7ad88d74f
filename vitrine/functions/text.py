"""Free-text normalization. Only spaces are trimmed, and accents are always preserved."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing text values.
NOT_INFORMED = "NAO_INFORMADO"

_WORD_OR_SEPARATOR = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_WORD_START = r"\A[\p{L}\p{Nd}]"
_ALREADY_TITLE_CASE = r"\A(?:[\p{Lu}0-9][\p{Ll}0-9]*+(?:[ \p{Punct}]++|\z))*+\z"


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return F.trim(text) != ""


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and digits: ``guiné-bissau`` gives ``Guiné-Bissau``.

    ``initcap`` would start words only after spaces, and would change signs that are not letters.
    Most values arrive well spelt and skip the work.
    """

    def capitalize_token(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(_WORD_START), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(_WORD_OR_SEPARATOR), 0)
    capitalized = F.array_join(F.transform(tokens, capitalize_token), "")
    return F.when(text.rlike(_ALREADY_TITLE_CASE), text).otherwise(capitalized)


def clean_text(text: Column | str) -> Column:
    """Trim text, returning ``NOT_INFORMED`` if null or blank."""
    return _normalize_text(text, lambda trimmed: trimmed)


def clean_upper(text: Column | str) -> Column:
    """Trim and uppercase text, returning ``NOT_INFORMED`` if null or blank."""
    return _normalize_text(text, F.upper)


def clean_title(text: Column | str) -> Column:
    """Trim and title-case text, returning ``NOT_INFORMED`` if null or blank."""
    return _normalize_text(text, title_case)


def clean_slug(text: Column | str, usual: Collection[str] = ()) -> Column:
    """Trim, lowercase and replace spaces with ``_``, returning ``NOT_INFORMED`` if null or blank.

    Args:
        usual: Common values that are already slugs and can skip normalization.
    """
    text = F.col(text) if isinstance(text, str) else text
    slug = _normalize_text(
        text, lambda trimmed: F.replace(F.lower(trimmed), F.lit(" "), F.lit("_"))
    )
    return F.when(text.isin(*usual), text).otherwise(slug)


def _normalize_text(
    text: Column | str, normalize: Callable[[Column], Column]
) -> Column:
    return F.when(is_not_blank(text), normalize(F.trim(text))).otherwise(NOT_INFORMED)
