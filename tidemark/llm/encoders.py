"""Token ids of whole texts on executors, from vocabulary files that are read once and sent with the job."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, or in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_file(spark: SparkSession, path: str) -> Broadcast:
    """A vocabulary file's bytes for every executor. A vocabulary has a fixed size of a few megabytes."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def made_once(shared: Broadcast, make: Callable[[bytes], Any]) -> Any:
    """What `make` builds from the shared file; a Python worker builds it once and keeps it for its later tasks."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(held["file"])
    return held["made"]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the letters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


#: The pattern that cuts text into words before byte-level merges.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelEncoder:
    """Ids of texts under a byte-level BPE file of the tokenizers library, as little-endian unsigned 32-bit integers.

    Ids must follow the order of merges, as they do in such files. Special tokens found in a text are one id each.
    """

    def __init__(self, file: bytes):
        from tiktoken import Encoding

        spec = json.loads(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
