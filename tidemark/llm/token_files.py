"""Files of token ids that take little more than a byte for a frequent token.

Ids are replaced by their rank among all ids by frequency. A rank is written in as few whole bytes
as it needs, and how many that are stands apart in control bytes, four ranks to one. So a reader
looks the lengths of four ranks up at once, and numpy decodes a block without a loop.

A folder holds ``ranking.npy`` (rank to id) and any number of ``*.ids`` files. A file is a series
of blocks of whole documents. A block has, little-endian: its number of documents, ids and data bytes
(8 bytes each), the documents' own ids (8 bytes each) and lengths (4 bytes each), the control
bytes and the data bytes.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import identified, stored, texts
from tidemark.llm.tokens import byte_alphabet
from tidemark.plans.workspace import new_run_folder

BLOCK_IDS = 1 << 20
#: Ids that one task sorts and writes.
PART_IDS = 1 << 25
RANKING = "ranking.npy"
#: Bytes taken by each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
#: Starts of special tokens, and characters that composition or lower-casing might change in other than the plain way.
RARE = re.compile(r"[^\t-\r -~À-ÖØ-öø-įĲ-ſ]|<\|")
RARE_WORD = re.compile(rf"[^\t-\r ]*(?:{RARE.pattern})[^\t-\r ]*")
#: How the tokenizer parts other words, once in lower case.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ\s]+")

TOKENIZED = "doc_id long, n_tokens long, ids binary"
MANIFEST = "part long, file int, name string, documents long, ids long"
READ = "doc_id long, start long, n_tokens long, ids binary"


# -- One block of ids ----------------------------------------------------------------------


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit ranks."""
    extra = (ranks > 0xFF).astype("uint8") + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.append(extra, np.zeros(-len(extra) % 4, "uint8")).reshape(-1, 4)
    control = (fours << np.arange(0, 8, 2, dtype="uint8")).sum(1, dtype="uint8")
    return control, ranks.astype("<u4").view("uint8").reshape(-1, 4)[np.arange(4) <= extra[:, None]]


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ranks behind control and data bytes."""
    ranks = np.zeros((count, 4), "uint8")
    ranks[np.arange(4) < LENGTHS[control].reshape(-1)[:count, None]] = data
    return ranks.view("<u4").ravel()


def write_block(out, doc_ids: list[int], lengths: list[int], ranks: np.ndarray) -> None:
    control, data = encode_ranks(ranks)
    for part in np.array([len(doc_ids), len(ranks), len(data)], "<i8"), np.array(doc_ids, "<i8"), np.array(lengths, "<u4"), control, data:
        out.write(part.tobytes())


def read_blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and ranks of each block of an open file."""
    take = lambda kind, n: np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind)
    while len(head := take("<i8", 3)):
        documents, count, size = head.tolist()
        ids, lengths = take("<i8", documents), take("<u4", documents)
        yield ids, lengths, decode_ranks(take("uint8", -(-count // 4)), take("uint8", size), count)


# -- Files on any file system ----------------------------------------------------------------


def file_system(folder: str):
    """The file system behind a folder's path or URI, and the folder's path there."""
    from pyarrow import fs

    if re.match(r"file:/|/", folder):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=2)
def read_ranking(folder: str) -> np.ndarray:
    """The ids of a folder of token files, most frequent first."""
    system, path = file_system(folder)
    with system.open_input_stream(posixpath.join(path, RANKING)) as f:
        return np.load(io.BytesIO(f.read()))


# -- Tokenizing ------------------------------------------------------------------------------


class WordEncoder:
    """Token ids of whole texts, for BPE tokenizers that lower-case and whose tokens never hold white space.

    White space then parts a text into words that do not influence each other. Words of common Latin
    letters, digits and punctuation go through a faster engine with the same vocabulary, in which a zero
    byte stands for the end of a piece; all others go through the tokenizer library. Ids are bytes:
    two for each id where the vocabulary allows it.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        alphabet, end = byte_alphabet(), "</w>"
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                ranks[bytes(alphabet[c] for c in token.removesuffix(end)) + b"\0" * token.endswith(end)] = i
        self.engine = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})

    def common(self, text: str) -> bytes:
        ids = self.engine.encode_ordinary("\0".join([*PIECES.findall(text.lower()), ""]))
        return np.array(ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids."""
        if not RARE.search(text):
            return self.common(text)
        found, at = [], 0
        for word in RARE_WORD.finditer(text):
            ids = self.tokenizer.encode(word.group(), add_special_tokens=False).ids
            found += [self.common(text[at : word.start()]), np.array(ids, self.kind).tobytes()]
            at = word.end()
        return b"".join([*found, self.common(text[at:])])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
    return WordEncoder(path)


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, the end id last."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            end = np.array([end_id], encoder.kind).tobytes()
            ids = [encoder.encode(t) + end for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(i) // len(end) for i in ids], "ids": ids})

    return texts(documents).mapInPandas(encode, TOKENIZED)


# -- Writing and reading ---------------------------------------------------------------------


def id_ranking(rows: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur, most frequent first; as many as the vocabulary has at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, "int64")
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch["ids"]), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    counts = rows.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()], "<u4")


def write_token_files(rows: DataFrame, folder: str, kind: str = "<u4") -> DataFrame:
    """Write tokenized documents (``doc_id, n_tokens, ids``, the ids of numpy type ``kind``) to ``folder`` in ascending order of ``doc_id``.

    Returns the manifest: the files in order, with the documents and ids in each. A task that runs
    again writes files of its own, and only those of the run that counted are in the manifest, so
    lost executors and repeated attempts do no harm.
    """
    ranking = id_ranking(rows, kind)
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(posixpath.join(path, RANKING)) as f:
        np.save(f, ranking)
    places = np.zeros(int(ranking.max(initial=0)) + 1, "<u4")
    places[ranking] = np.arange(len(ranking), dtype="<u4")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        part, name, documents, total = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids", 0, 0
        doc_ids, lengths, ids = [], [], []
        with system.open_output_stream(posixpath.join(path, name)) as out:

            def flush() -> None:
                write_block(out, doc_ids, lengths, places[np.frombuffer(b"".join(ids), kind)])
                for waiting in doc_ids, lengths, ids:
                    waiting.clear()

            waiting = 0
            for batch in batches:
                for doc_id, n, own in zip(batch["doc_id"], batch["n_tokens"], batch["ids"]):
                    doc_ids.append(doc_id)
                    lengths.append(n)
                    ids.append(own)
                    documents, total, waiting = documents + 1, total + n, waiting + n
                    if waiting >= BLOCK_IDS:
                        flush()
                        waiting = 0
            if doc_ids:
                flush()
        yield pd.DataFrame({"part": [part], "file": [0], "name": [name], "documents": [documents], "ids": [total]})

    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    # The hash orders documents that share an id, and lets a great many of them be split.
    order = rows.withColumn("tie", F.xxhash64("ids")).repartitionByRange(1 + total // PART_IDS, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return stored(order.select("doc_id", "n_tokens", "ids").mapInPandas(write, MANIFEST), "token-files").where("documents > 0")


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Documents of the files in ``manifest``: ``doc_id``, the number of ids before it (``start``), and its ids.

    Each file is read by one task, block by block.
    """
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    files = manifest.select("name", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for batch in batches:
            for name, start in zip(batch["name"], batch["start"]):
                with system.open_input_stream(posixpath.join(path, name)) as source:
                    for doc_ids, lengths, ranks in read_blocks(source):
                        ends = np.cumsum(lengths, dtype="int64")
                        ids = read_ranking(folder)[ranks].tobytes()
                        yield pd.DataFrame(
                            {
                                "doc_id": doc_ids,
                                "start": start + ends - lengths,
                                "n_tokens": lengths.astype("int64"),
                                "ids": [ids[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), lengths.tolist())],
                            }
                        )
                        start += int(ends[-1])

    files = stored(files, "token-files")
    return identified(files.repartition(max(1, files.count()), "name").mapInPandas(read, READ))


def through_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Tokenize documents, write them as token files in ascending order of ``doc_id``, and read those back.

    ``folder`` is a new folder unless given. A null or empty text is one that holds only ``end_id``;
    documents without an id come first and repeated rows are kept each; other columns are not read.
    """
    spark = documents.sparkSession
    folder = folder or new_run_folder(spark, "token-files")
    rows = stored(tokenized(documents, tokenizer, end_id), "token-files")
    return read_token_files(spark, folder, write_token_files(rows, folder, word_encoder(tokenizer).kind))
