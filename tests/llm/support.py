"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
PAGES_SCHEMA = "page_id LONG, url STRING, html STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one",
    "ends in a space ",
    "  Two  spaces,\ttabs\r\n\n and\x0bother\x0cbreaks \n",
    "it's we'll 12345 3.14 \x00 \x1c nul",
    "no\xa0break \xa0 thin  wide　 é à ñ ß İ 漢字 🚲🚲 é ▁ ▁mark",
    "a <|endoftext|> b  <|endoftext|><s> </s>",
    "x" * 3000,
    " " * 700 + "!?" * 400,
]

_COMMON_WORDS = "the of and to a in is that it for".split()
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def generate_prose(n_words, seed):
    """Generate sentences that mix random pseudo-words with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, ...)`` tuples; omitted columns are null."""
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add a column with a dotted name, and columns that collide with an operator's own."""
    return df.withColumns({name: lit("clash") for name in ("odd.name", *names)})


def find_repeated_spans(texts, window):
    """Return each text's maximal byte ranges covered by repeated n-grams of length ``window``."""

    def get_ngrams(text):
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(text))
    result = []
    for text in texts:
        spans = []
        for start, ngram in enumerate(get_ngrams(text)):
            if counts[ngram] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + window))
        result.append(spans)
    return result
