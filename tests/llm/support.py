"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import defaultdict
from itertools import accumulate

from tideline.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key page bucket chain row doc version hash size rank copies score length start kept line tokens
    block leader digest label rate sequence_id offset fingerprint row_hash spans place""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "größe ß 🙂\r\n",
    "a\x00b\x0bc\x0cd",
]


def generate_words(seed, count, vocabulary=5000):
    """Return a list of random words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def generate_low_quality_text(seed):
    """Return synthetic low-quality text: uppercase words with exclamation marks, or a single repeated word."""
    return (
        [f"{word.upper()}!!" for word in generate_words(seed, 60)]
        if seed % 2
        else generate_words(seed, 1) * 60
    )


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return words


def make_documents_df(spark, rows, add_conflicting_columns=True):
    """Create a three-partition DataFrame from texts, word lists or ``(doc_id, text[, source])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (doc_id, to_text(text), *(source or ["web"])) for doc_id, text, *source in rows
    ]
    df = create_small_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"map('of', doc_id) AS {name}"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ),
    )


def to_text(text):
    return " ".join(text) if isinstance(text, list) else text


def split_into_words(text):
    return (text or "").encode().split()


def uses_python_udf(*plans):
    return any(re.search("Python|InArrow|InPandas", plan) for plan in plans)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def assert_packed_without_gaps(chunks, max_length):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= max_length
        )
    return len(sequences)
