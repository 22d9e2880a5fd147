"""Small test corpora and naive reference implementations of the operators."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa

from tests.support.compare import assert_same_rows, rows_of

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# The operators' output and temporary column names, which may collide with input columns.
COLLIDING_COLUMNS = (
    "score kept size count rank salt data doc node lot text_hash mix token_ids decoded lang_pred "
    "_result _key _rank _cell _plan _group _salt"
).split()

# Syllables and stop words for generating synthetic text that resembles five languages.
LANGUAGES = {
    "en": ("th ing er wh ed ly sh ou", "the and of with"),
    "de": ("sch ung ei keit ü ch ß pf", "der und nicht ein"),
    "nl": ("ij oe aa sch ui lijk ge ee", "het een van niet"),
    "fr": ("eau é oi que è ment aux ç", "le des est pour"),
    "es": ("ción ñ ado ll os í rr ue", "el los para una"),
}


def documents(spark, rows, clashing=False):
    """Create a two-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    for name in COLLIDING_COLUMNS * clashing:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(2)


def generate_text(seed, num_words, lang="en"):
    """Generate synthetic text that shares no long substring with text from other seeds."""
    rng, (syllables, stop_words) = random.Random(f"{seed}{lang}"), map(
        str.split, LANGUAGES[lang]
    )
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(num_words)
    )


def replace_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and IDs."""
    return [
        (901, None, "en", "a"),
        (902, "", None, None),
        (903, " \t\n", "en", "b"),
        (904, "12 345 !?", None, "a"),
        (905, generate_text(905, 40_000), "en", "b"),
        (906, generate_text(906, 60), "en", None),
        (906, generate_text(906, 60), "en", None),
        (907, generate_text(907, 60), "en", "a"),
        (907, generate_text(908, 60, "de"), "de", "a"),
        (None, generate_text(909, 60, "fr"), "fr", "b"),
        (None, None, None, None),
    ]


def index_by_doc_id(df):
    return {row["doc_id"]: row for row in rows_of(df)}


def assert_equals_sql(df, sql, **tables):
    """Assert that the DataFrame matches a DuckDB query's result, comparing the query's columns."""
    db = duckdb.connect()
    for name, table in tables.items():
        db.register(name, table.toArrow())
    expected = db.sql(sql).to_arrow_table()
    assert_same_rows(rows_of(df.select(*expected.column_names)), expected.to_pylist())


def reference_substring_dedup(texts, width, keep_first):
    """Return each text's bytes with duplicate substrings removed, by counting every window.

    ``texts`` must be in corpus order.
    """
    docs = [(text or "").encode() for text in texts]
    windows = [
        [doc[offset : offset + width] for offset in range(len(doc) - width + 1)]
        for doc in docs
    ]
    counts = Counter(w for doc_windows in windows for w in doc_windows)
    seen = set()
    results = []
    for doc, doc_windows in zip(docs, windows):
        keep_mask = bytearray(b"\1" * len(doc))
        for offset, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                keep_mask[offset : offset + width] = bytes(width)
            seen.add(window)
        results.append(bytes(byte for byte, keep in zip(doc, keep_mask) if keep))
    return results


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    offsets = range(max(1, len(words) - width + 1) if words else 0)
    return frozenset(tuple(words[offset : offset + width]) for offset in offsets)


def reference_similar_pairs(sets, threshold=0.75):
    """Return the key pairs whose sets meet the Jaccard similarity threshold, by brute force."""
    min_similarity = Fraction(str(threshold))
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= min_similarity * len(sets[a] | sets[b])
    }


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
