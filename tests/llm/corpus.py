"""Small test corpora. All texts, pages and URLs are synthetic."""

import random
import shutil
import zlib
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import rows_frame
from tests.comparing import Rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "score count rank position slot digest block term whole payload host path edits _salt _rank quality draw".split()


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(
    spark: SparkSession, texts: list[str | None], first_id: int = 0
) -> DataFrame:
    """Create one document per text, with consecutive IDs and extra columns to test for name conflicts."""
    return with_conflicting_columns(
        rows_frame(spark, enumerate(texts, first_id), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS),
        "1 AS `dotted.name`",
    )


def run_duckdb_query(query: str, data_dir: str) -> Rows:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table().to_pylist()


def copy_with_modified_holdout(
    data_dir: str,
    output_dir: Path,
    table_name: str,
    get_updates: Callable[[dict], dict],
) -> str:
    """Copy a data directory and update the rows of held-out documents in one table."""
    source_table = pq.read_table(
        shutil.copytree(data_dir, output_dir, dirs_exist_ok=True)
        / f"{table_name}.parquet"
    )
    rows = [
        row | get_updates(row) if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
        for row in source_table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, source_table.schema),
        output_dir / f"{table_name}.parquet",
    )
    return str(output_dir)


def write_edge_case_corpus(source_dir: str, output_dir: Path) -> None:
    """Write the corpus tables with edge cases added: null, blank, very long, duplicate and unusually formatted values."""
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in ("documents", "pages", "labels", "benchmark")
    }
    item_text = tables["benchmark"]["text"][0].as_py()
    long_text = make_random_text(1, 20_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "\xa0",
            "123 !!!",
            "one",
            "ONE",
            "one two",
            "two one",
            "a b",
            "ab",
            " a\tb ",
        ),
        *(
            "İSTANBUL K ÉTÉ",
            "istanbul k été",
            "😀 中文。日本語",
            "nul\0inside",
            "la " * 500,
            "la " * 9,
        ),
        *(
            long_text,
            long_text + " the end",
            item_text.upper(),
            f"{item_text} {item_text}",
            "Tiny; ITEM!",
            "tiny other item",
        ),
        *["a copy that many documents share"] * 130,
    ]
    pages = [
        *(
            (url, "<p>same")
            for url in (
                None,
                "",
                "example.com/en/",
                "://",
                "http://example.com",
                "http://com/",
            )
        ),
        *(
            (url, None)
            for url in (
                "HTTP://WWW.Example.COM/en/x",
                "http://example.com/EN/",
                "http://notexample.com/en/",
            )
        ),
        *(
            (url, "")
            for url in (
                "http://a.net/es",
                "http://a.net?/es/",
                "http://a.net:80/fr/",
                "http://x.org/?u=a://b.net/es/",
            )
        ),
        (
            "http://ÉXAMPLE.net/fr/é\r\nInjected: yes",
            "<article>é\r\n\r\nWARC/1.1\r\n</article>",
        ),
        *[("http://a.www.example.com/en/#top", "é" * 500)] * 130,
        *[("http://b.example.com/en/", "x" * 999)] * 2,
        ("http://long.example/" + "a/" * 5000, f"<article><p>{long_text}</article>"),
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 9000 + n, "text": text, "source": [None, "odd"][n % 2]}
            for n, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": 9000 + n, "url": url, "html": html}
            for n, (url, html) in enumerate(pages)
        ],
        "labels": [
            {"doc_id": 9000, "quality": 1},
            {"doc_id": 9005},
            {"doc_id": -1, "quality": 0},
        ],
        "benchmark": [
            {"item_id": 1000 + n, "text": text}
            for n, text in enumerate(
                [
                    None,
                    "",
                    "?!",
                    "tiny item",
                    "été",
                    item_text,
                    "la " * 12,
                    "never seen words",
                ]
            )
        ],
    }
    for name, table in tables.items():
        extended_table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(extended_table, output_dir / f"{name}.parquet")
