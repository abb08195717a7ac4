"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import create_df

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Extra columns whose names collide with those that the operators add or use internally.
CONFLICTING_COLUMNS = """_row a.b band blob_id bucket component count digest draw findings held_out host keeper
kind label length n_hit n_replaced n_words node number offset path payload row rule Score size
template value verdict""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to in is on".split()


def prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=3)) + rng.choice(
            ["", "", "", "", "", "", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice(["###", "$$$", "%%%"]) for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(word for word in words[:4] for _ in range(n_words // 4)),
        ]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame from ``(id, text)`` pairs, or from texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, "doc_id bigint, text string")


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate tables with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    rng = random.Random(0)
    benchmark_item = prose(rng, 30)
    base_text = prose(rng, 120)
    long_text = prose(rng, 150_000)
    texts = [
        *[
            None,
            "",
            " \t\n",
            "one",
            "ONE",
            "one two three",
            "\x00",
            "😀 😀 É é\u00a0x\u2003y\x1cz",
        ],
        *[
            base_text,
            base_text,
            base_text.upper(),
            apply_random_edits(rng, base_text, 1),
            apply_random_edits(rng, base_text, 30),
        ],
        *[
            f"{base_text} {benchmark_item.title()}!",
            benchmark_item.replace(" ", " -- "),
            "Short item",
            "short é item",
        ],
        *[
            long_text,
            f"{long_text} {benchmark_item} token=abcdef",
            "x" * 300_000,
            "la " * 50_000,
        ],
        "line one\nline one\n \n \nline one\r\n<|endoftext|> it's ΟΔΟΣ e\u0301 \u0301",
        "😀 PassWord' : \"hunter22 secret=token=abc api_key=short "
        f"AKIA{'A' * 16} {'f' * 24} {'0' * 23}",
        "Mary Quill wrote to mary@mail.example from 10.1.2.3, toKen=abcdefg",
        *(prose(rng, 60) for _ in range(30)),
        *(junk(rng, 60) for _ in range(12)),
    ]
    docs = list(enumerate(texts))
    docs += [
        docs[8],
        docs[1],
        (9, "a second text of id nine"),
        (None, base_text),
        (None, None),
    ]
    docs += [(-5, "one"), (2**63 - 1, prose(rng, 20))]
    labels = [(n, int(n < len(texts) - 12)) for n in range(8, len(texts))]
    labels += [(None, 1), (0, None), (1, 7), (3, 0), (3, 1), labels[-1], (999, 0)]
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://example.com?/en/",
        ],
        *[
            "https://WWW.Example.COM/en/1",
            "x://a.www.example.com/en/#f",
            "x://notexample.com/en/",
        ],
        *[
            "http://example.com/EN/",
            "http://net/es/a\nb?q=x://y/",
            "http://É.example.net:80/fr/",
        ],
        *[
            "x://example.org" + "/a" * 5000,
            "x://example.org//*/{n}",
            "x://example.com/en/\r\nA: b",
        ],
    ]
    payloads = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "e" * 99,
        "e" * 99,
        long_text,
        long_text,
        "WARC/1.1\r\n\r\n" * 20,
    ]
    pages = [(20 - n, url, payloads[n % len(payloads)]) for n, url in enumerate(urls)]
    return {
        "documents": docs,
        "labels": labels,
        "benchmark": [
            *[
                (10, benchmark_item),
                (9, benchmark_item),
                (9, benchmark_item),
                (3, "short, ITEM"),
                (3, "two"),
            ],
            *[(4, None), (5, " ?! "), (None, "three")],
        ],
        "pages": [
            *pages,
            pages[2],
            pages[-1],
            (None, None, long_text),
            (None, "x://y", "z" * 100),
        ],
    }


def write_tables(data_dir: Path, extra_columns=(), **tables: list[tuple]) -> str:
    """Write each table as two Parquet files and return the directory. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        (data_dir / f"{table_name}.parquet").mkdir()
        for part in range(2):
            rows = tables.get(table_name, [])[part::2]
            columns = {
                column: pa.array([row[i] for row in rows], dtype)
                for i, (column, dtype) in enumerate(schema.items())
            } | {
                column: pa.array([column] * len(rows), pa.string())
                for column in extra_columns
            }
            pq.write_table(
                pa.table(columns),
                data_dir / f"{table_name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns or SCHEMAS[table_name])
    )
    return list(zip(*table.to_pydict().values()))
