"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staymill.llm.tokens import vocabulary_path

Document = tuple[int | None, str | None]

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    key key_ KEY__ number outcome hits more_hits spans start length score kept reason fingerprint label
    position range ids shard band payload page original n_words prediction result scan a.b
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "an er in on th re ing tion ed st ou ly"
) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = Random(seed)
    syllable_list = syllables.split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(syllable_list[:6])
        return "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).strip()


def make_documents(texts: Iterable[str | None]) -> list[Document]:
    return list(enumerate(texts))


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, empty and long texts, special characters, duplicates, and reused or extreme IDs."""
    duplicate_text = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (
            5,
            "Ünïcode ΟΔΟΣ 語 語\u00a0x\u2003y \x00 \x1c 😀  two  spaces <|endoftext|> it's\n\n end ",
        ),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(2, 90)),
        (7, generate_text(3, 90)),
        (None, generate_text(4, 90)),
        (None, generate_text(5, 90)),
        (None, None),
        (-(2**63) + 1, generate_text(6, 70)),
        (2**63 - 1, "x" * 20_000),
        (8, generate_text(7, 170_000)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], column_names=("doc_id", "text")
) -> DataFrame:
    ids, texts = list(zip(*documents)) or ((), ())
    return spark.createDataFrame(
        pa.table(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], column_names
        )
    )


def add_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def sliding_windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(size))))


def reference_token_ids(
    vocabulary: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]
