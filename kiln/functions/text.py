"""Text normalisation as chained built-in expressions (JVM-side, inside whole-stage codegen).

Java regular expressions need ``(?U)`` for Unicode white space and ``$1`` for group
references; both are used below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The common 179-word English stop-word list (lower case), in its usual order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself yourselves "
    "he him his himself she she's her hers herself it it's its itself they them their theirs themselves "
    "what which who whom this that that'll these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don don't should should've "
    "now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn "
    "hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn "
    "shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()

# Punctuation deleted before splitting prose into words (apostrophes are kept).
PROSE_DELETE_CHARS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n0123456789"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shorten_runs(c: Column | str) -> Column:
    """Runs of three or more equal characters become two."""
    return F.regexp_replace(_c(c), r"(.)\1{2,}", "$1$1")


def normalize_social_text(c: Column | str) -> Column:
    """Lower case; drop links and mentions; non-ASCII-alphanumerics to spaces; shorten runs.

    Links run from ``http://`` or ``https://`` (or `` www.`` after a space) to the next
    space; a mention is ``@`` and the non-white-space run after it.
    """
    t = F.lower(_c(c))
    t = F.regexp_replace(t, r"(?:https?://| www\.)[^ ]*", "")
    t = F.regexp_replace(t, r"(?U)@\S+", "")
    t = F.regexp_replace(t, r"[^a-zA-Z0-9]", " ")
    return shorten_runs(t)


def squeeze_spaces(c: Column | str) -> Column:
    """Join the non-empty space-separated pieces with single spaces."""
    return F.array_join(F.filter(F.split(_c(c), " "), lambda p: p != ""), " ")


def clean_tweet(c: Column | str) -> Column:
    return squeeze_spaces(normalize_social_text(c))


def clean_post(c: Column | str) -> Column:
    """Tweet cleaning, then pieces made only of digits and the whole word ``rt`` are removed."""
    pieces = F.split(normalize_social_text(c), " ")
    kept = F.filter(pieces, lambda p: (p != "") & ~p.rlike("^[0-9]+$") & (p != "rt"))
    return F.array_join(kept, " ")


def space_tokens(c: Column | str) -> Column:
    return F.filter(F.split(_c(c), " "), lambda p: p != "")


def remove_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def vectorizer_tokens(c: Column | str) -> Column:
    """Maximal runs of two or more letters or digits, in order."""
    return F.regexp_extract_all(_c(c), F.lit(r"[a-z0-9]{2,}"), 0)


def ngrams(tokens: Column, n_min: int = 1, n_max: int = 1) -> Column:
    """All n-grams for n in [n_min, n_max], joined by one space, in order of n then position.

    Shifted copies of the token list are zipped, so the lambda only sees the zipped
    struct. The list is bound to a lambda variable, so that it is made once per row and
    not once for each use.
    """
    if n_max == 1:
        return tokens
    return F.transform(F.array(tokens), lambda t: _ngrams(t, n_min, n_max))[0]


def _ngrams(tokens: Column, n_min: int, n_max: int) -> Column:
    parts = []
    for n in range(n_min, n_max + 1):
        if n == 1:
            parts.append(tokens)
            continue
        shifted = [F.slice(tokens, k + 1, F.greatest(F.size(tokens) - k, F.lit(1))) for k in range(n)]
        zipped = F.arrays_zip(*[x.alias(f"t{k}") for k, x in enumerate(shifted)])
        full = F.filter(zipped, lambda s: s[f"t{n - 1}"].isNotNull())
        grams = F.transform(full, lambda s: F.concat_ws(" ", *[s[f"t{k}"] for k in range(n)]))
        parts.append(F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0]


def strip_unicode_space(c: Column | str) -> Column:
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")


def prose_words(c: Column | str) -> Column:
    """Lower case, delete punctuation, tab, newline and digits (apostrophes stay), split on spaces."""
    t = F.translate(F.lower(_c(c)), PROSE_DELETE_CHARS, "")
    return F.filter(F.split(t, " "), lambda p: p != "")
