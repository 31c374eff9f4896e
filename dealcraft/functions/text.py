"""Text column expressions.

Patterns are Java regular expressions evaluated by Spark; they are written to
mean the same thing under RE2 (used by the SQL checks).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (includes the no-break space).
WHITE_SPACE_CLASS = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                     r"\x{202F}\x{205F}\x{3000}")
WORD_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"
WHITE_SPACE_RUN = f"[{WHITE_SPACE_CLASS}]+"
# The 32 ASCII punctuation characters: ! through /, : through @, [ through `, { through ~.
ASCII_PUNCT_CLASS = r"!-/:-@\[-`{-~"
ASCII_PUNCT = f"[{ASCII_PUNCT_CLASS}]"
# ASCII punctuation without the apostrophe, plus white space: word separators for the word index.
INDEX_SEPARATORS = f"[{WHITE_SPACE_CLASS}!-&(-/:-@\\[-`{{-~]+"
TOKEN_CHARS = r"[\p{L}\p{Nd}_]"
UPPER = r"\p{Lu}"
LOWER_OR_TITLE = r"[\p{Ll}\p{Lt}]"
# A word in title case has a capital, no run of cased letters that starts in lower case, and no capital
# right after a cased letter.  None of the patterns repeats a group, so words of any length are safe.
CAPITAL = r"[\p{Lu}\p{Lt}]"
LOWER_START = r"(?:^|[^\p{Lu}\p{Ll}\p{Lt}])\p{Ll}"
LATE_CAPITAL = r"[\p{Lu}\p{Ll}\p{Lt}][\p{Lu}\p{Lt}]"

# Symbols deleted from titles before cleaning white space.
TITLE_SYMBOLS = "!@#$_“”¨«»®´·º½¾¿¡§£₤‘’"

# Standard Russian stop-word list (the 151 words shipped with Spark's StopWordsRemover), in its order.
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне было "
    "вот от меня еще нет о из ему теперь когда даже ну вдруг ли если уже или ни быть был него до вас нибудь "
    "опять уж вам ведь там потом себя ничего ей может они тут где есть надо ней для мы тебя их чем была сам "
    "чтоб без будто чего раз тоже себе под будет ж тогда кто этот того потому этого какой совсем ним здесь "
    "этом один почти мой тем чтобы нее сейчас были куда зачем всех никогда можно при наконец два об другой "
    "хоть после над больше тот через эти нас про всего них какая много разве три эту моя впрочем хорошо "
    "свою этой перед иногда лучше чуть том нельзя такой им более всегда конечно всю между"
).split()


def stop_word_array() -> Column:
    return F.array(*[F.lit(w) for w in RUSSIAN_STOP_WORDS])


def text_or_empty(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def words(c: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), F.lit(0))


def is_title_word(word: Column) -> Column:
    """Whether each run of cased letters in ``word`` starts with a capital and goes on in lower case."""
    return word.rlike(CAPITAL) & ~word.rlike(LOWER_START) & ~word.rlike(LATE_CAPITAL)


def count_matches(c: Column, pattern: str) -> Column:
    return F.regexp_count(c, F.lit(pattern)).cast("long")


def clean_title(c: Column) -> Column:
    """Lower-case, delete ``TITLE_SYMBOLS``, collapse white space runs to one space, trim; NULL gives 'name error'."""
    deleted = F.translate(F.lower(c), TITLE_SYMBOLS, "")
    cleaned = F.trim(F.regexp_replace(deleted, WHITE_SPACE_RUN, " "))
    return F.when(c.isNull(), F.lit("name error")).otherwise(cleaned)


def normalize_text(c: Column) -> Column:
    """Lower-case, ASCII punctuation to spaces, split on spaces, drop 0/1-character pieces and stop words."""
    pieces = F.split(F.regexp_replace(F.lower(c), ASCII_PUNCT, " "), " ")
    stop = stop_word_array()
    kept = F.filter(pieces, lambda w: (F.length(w) > 1) & ~F.array_contains(stop, w))
    return F.array_join(kept, " ")


def tokens(c: Column, min_len: int = 1) -> Column:
    """Lower-cased runs of letters, digits and underscores of at least ``min_len`` characters."""
    return F.regexp_extract_all(F.lower(c), F.lit(f"{TOKEN_CHARS}{{{min_len},}}"), F.lit(0))


def once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)`` with ``c`` computed only once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(c), use), F.lit(0))


def with_bigrams(toks: Column) -> Column:
    """Tokens followed by each adjacent pair joined by a space."""
    def joined(t: Column) -> Column:
        n = F.size(t)
        pairs = F.when(n >= 2, F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1),
                                          lambda a, b: F.concat(a, F.lit(" "), b))) \
            .otherwise(F.array().cast("array<string>"))
        return F.concat(t, pairs)

    return once(toks, joined)


def char_ngrams(c: Column, lo: int = 2, hi: int = 4) -> Column:
    """All character substrings of lengths ``lo`` to ``hi`` (code points)."""
    def parts(t: Column) -> Column:
        n = F.length(t)
        return F.concat(*[
            F.when(n >= k, F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(t, i, k)))
            .otherwise(F.array().cast("array<string>")) for k in range(lo, hi + 1)])

    return once(c, parts)


def index_words(c: Column) -> Column:
    """Lower-cased pieces split on white space and ASCII punctuation except the apostrophe."""
    return F.filter(F.split(F.lower(c), INDEX_SEPARATORS), lambda w: F.length(w) > 0)
