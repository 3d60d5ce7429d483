"""Helpers for building small test corpora. All of their text is synthetic."""

import os
import random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df

TABLE_SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "benchmark": "item_id LONG, text STRING",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "  padded   with  runs of                                        spaces  ",
    "nul\x00byte and \x1c separators \x85\xa0 　 here",
    "Größe İstanbul ΣΊΣΥΦΟΣ ǅ ﬁn é́",
    "日本語のテキスト。中文文本！한국어",
    "🙂🙂 👩‍👩‍👧 \U0001d518\U0001d52b \U00030000 \U0010ffff �",
    "▁literal ▁▁ marks▁",
    "<s>control</s> <unk> <0x41> <|endoftext|>",
    "it's they're we've I'm he'll she'd don't 'tis ''s '",
    "1234567890 3.14 ½ ٣",
    "!!!???... --- ===",
    "line one\r\n\r\nline two;\r\n",
    "z" * 3000,
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu we xa yo zi be do fa",
) -> str:
    """Generate sentences of random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def create_documents_df(spark, texts, partitions: int = 3):
    """Create a DataFrame from the texts, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id LONG, text STRING", enumerate(texts)).repartition(
        partitions
    )


def get_values_by_doc_id(df, column: str) -> list:
    """Return the values of a column, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_corpus(output_dir, **tables) -> str:
    """Write the corpus tables as Parquet; any table not provided is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_sample_dir(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet").to_pylist()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
