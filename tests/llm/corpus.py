"""Synthetic documents and helpers for the LLM data tests."""

import os
import random
import re

CORPUS_SCHEMA = "doc_id long, text string, lang string, score string, row int, key string, count int"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ver ei ach ö tz ge".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 ...",
    "One",
    "İ ǅ ß 日本語 😀 é ΟΔΟΣ a b \x1c \0",
    "x" * 3000,
]


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows(first_id=10_000):
    """Return ``doc_id, text, lang`` rows with edge-case texts, a very long text, a duplicate row and a null ID."""
    rows = [
        (first_id + i, text, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)])
    ]
    return [*rows, rows[4], (None, generate_text("unnamed", 20), None)]


def frame(spark, rows):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    return spark.createDataFrame(
        [(*row, "extra", 1, "extra", 2) for row in rows], CORPUS_SCHEMA
    ).coalesce(2)


def words(text):
    return re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
