"""Compute exact token IDs using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

import hashlib
import json
import os
from dataclasses import dataclass
from itertools import batched, chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from rehearsal.llm.words import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_IDS = pa.large_list(pa.uint32())
# Limits for each Python worker's word cache: maximum entries and maximum characters per word.
_KNOWN_WORDS, _KNOWN_WORD_CHARS = 340_000, 32
_WORDS_PER_RUN = 64


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Check that tokens cover each byte exactly once and never span a word and the next space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["rstrip"] or token["lstrip"] for token in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token ID."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including their leading whitespace, and each text's offset into them.

    Splits only after characters that are unambiguously non-whitespace: printable ASCII or U+00C0
    to U+07FF. Elsewhere, adjacent words stay joined, which is slower but still correct.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]
    can_split_after = (data > 0x20) & (data < 0x7F)
    can_split_after[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split_after[:-1] & (data[1:] == 0x20)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _encode_words(
    tokenizer: tokenizers.Tokenizer, token_lengths: np.ndarray, words: list[str]
) -> dict[str, bytes]:
    """Map each word to its token IDs, packed as bytes.

    The tokenizer's overhead per input is about the cost of encoding one word. Words that can be
    safely concatenated are therefore encoded in chunks, and their IDs are split by byte offset.
    """
    joinable, standalone = [], []
    for word in words:
        can_split_after = "!" <= word[-1] <= "~" or "\xc0" <= word[-1] <= "\u07ff"
        (joinable if can_split_after and word[0] == " " else standalone).append(word)
    chunks = [
        "".join(chunk) for chunk in batched(joinable, _WORDS_PER_RUN)
    ] + standalone
    encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )
    words = joinable + standalone
    word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
    id_offsets = 4 * lengths_to_offsets(token_lengths[ids]).searchsorted(word_offsets)
    packed_ids = ids.tobytes()
    return {
        word: packed_ids[start:stop]
        for word, (start, stop) in zip(words, pairwise(id_offsets.tolist()))
    }


def _encode_with_word_cache(
    tokenizer: tokenizers.Tokenizer,
    token_lengths: np.ndarray,
    word_cache: dict,
    texts: pa.Array,
) -> pa.LargeListArray:
    """Encode texts, tokenizing only uncached words, since most words in a text are repeats."""
    words, text_offsets = _pretokenize(texts)
    words = words.dictionary_encode()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed_ids = list(map(word_cache.get, unique_words))
    new_entries = _encode_words(
        tokenizer,
        token_lengths,
        [word for word, ids in zip(unique_words, packed_ids) if not ids],
    )
    packed_ids = [
        ids or new_entries[word] for word, ids in zip(unique_words, packed_ids)
    ]
    cacheable = (
        entry for entry in new_entries.items() if len(entry[0]) <= _KNOWN_WORD_CHARS
    )
    word_cache.update(islice(cacheable, _KNOWN_WORDS - len(word_cache)))
    id_offsets = lengths_to_offsets(
        np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
    )
    ids_by_word = pa.LargeListArray.from_arrays(
        id_offsets, np.frombuffer(b"".join(packed_ids), np.uint32)
    )
    ordered_ids = ids_by_word.take(words.indices)
    return pa.LargeListArray.from_arrays(
        ordered_ids.offsets.take(text_offsets), ordered_ids.values
    )


@dataclass(frozen=True)
class Encoder:
    """A tokenizer broadcast to executors. Its file only needs to be readable on the driver.

    No BOS/EOS tokens are added, truncation and padding are disabled, and special tokens within a
    text get the library's default handling. ``version`` is a hash of the file contents and the
    library version.
    """

    version: str
    _shipped: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Encoder":
        file = Path(path or default_tokenizer_path())
        content = file.read_bytes()
        if file.suffix == ".model":
            library, token_lengths = sentencepiece, None
            tokenizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        elif file.suffix == ".json":
            library, config = tokenizers, json.loads(content)
            token_lengths = (
                _token_byte_lengths(config)
                if _supports_wordwise_encoding(config)
                else None
            )
            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
        else:
            raise ValueError(f"expected a .json or .model file, not {file}")
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        version = hashlib.sha256(library_version + content).hexdigest()
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        return cls(
            version, spark.sparkContext.broadcast((tokenizer, token_lengths, {}))
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of each text. Texts must not be null."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, token_lengths, word_cache = self._shipped.value
        if token_lengths is not None:
            return _encode_with_word_cache(tokenizer, token_lengths, word_cache, texts)
        if isinstance(tokenizer, sentencepiece.SentencePieceProcessor):
            return pa.array(tokenizer.encode(texts.to_pylist(), num_threads=1), _IDS)
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        return self.encode(texts).value_lengths()
