"""Tokenizer file readers. Files are read on the driver, and their lookup tables are serialized with the tasks."""

import json
import os
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

from trackframe.llm.kernels.byte_pairs import BytePairTokenizer
from trackframe.llm.kernels.offsets import OffsetTable
from trackframe.llm.kernels.pieces import PieceDecoder, PieceEncoder

SPACE_MARK = "▁"

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class ByteVocabulary(NamedTuple):
    """A byte-level BPE vocabulary: token ids, merges in rank order, and special token ids."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[bytes, int]

    def offset_table(self) -> OffsetTable:
        return OffsetTable(
            {
                token_id: token
                for token, token_id in [*self.ids.items(), *self.specials.items()]
            }
        )


def read_byte_pairs(path: str) -> BytePairTokenizer:
    """Build a tokenizer for merging and counting from the vocabulary loaded by :func:`read_byte_vocabulary`."""
    return BytePairTokenizer(*read_byte_vocabulary(path))


def read_byte_vocabulary(path: str) -> ByteVocabulary:
    """Read a byte-level BPE tokenizer in the JSON format of the tokenizers library.

    Raises ValueError for options that would tokenize differently from plain byte-level BPE.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), start=0x100)
    )

    def to_bytes(token: str) -> bytes:
        return token.translate(codepoint_to_byte).encode("latin-1")

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return ByteVocabulary(
        {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        },
        [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
        {token.encode(): token_id for token, token_id in special_tokens.items()},
    )


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation other than a leading space.

    Raises ValueError for other models.
    """

    def __init__(self, path: str) -> None:
        self._model = model = SentencePieceProcessor(model_file=path)
        self.dummy_prefix = model.normalize("a") != "a"
        self._ids = list(range(model.get_piece_size()))
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._pieces = {
            piece.replace(SPACE_MARK, " "): token_id
            for token_id, piece in enumerate(model.id_to_piece(self._ids))
            if not (
                model.is_control(token_id)
                or model.is_unknown(token_id)
                or model.is_byte(token_id)
            )
        }
        sample = "A\tﬁ  ｂ "
        if (
            not model.normalize(sample).endswith(sample.replace(" ", SPACE_MARK))
            or not all(model.is_byte(self._byte_ids))
            or any(model.is_unused(self._ids))
            or not all(map(self._is_merged_within_a_word, self._pieces))
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )

    def encoder(self, add_begin: bool = True, add_end: bool = True) -> PieceEncoder:
        prefix_ids = [self._model.bos_id()] * add_begin
        suffix_ids = [self._model.eos_id()] * add_end
        return PieceEncoder(
            self._pieces,
            self._model.get_score(self._ids),
            self._byte_ids,
            prefix_ids,
            suffix_ids,
        )

    def decoder(self) -> PieceDecoder:
        normal_pieces = {
            token_id: piece.encode() for piece, token_id in self._pieces.items()
        }
        unknown_id = self._model.unk_id()
        byte_pieces = {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        id_to_bytes = (
            normal_pieces
            | byte_pieces
            | {unknown_id: self._model.decode([unknown_id]).encode()}
        )
        return PieceDecoder(
            [id_to_bytes.get(token_id, b"") for token_id in self._ids],
            [token_id in normal_pieces for token_id in self._ids],
            unknown_id,
            self.dummy_prefix,
        )

    def offset_table(self) -> OffsetTable:
        """Build an offset table from the bytes of every piece that text can encode to, using plain spaces."""
        normal_pieces = {
            token_id: piece.encode() for piece, token_id in self._pieces.items()
        }
        return OffsetTable(
            normal_pieces
            | {token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)}
        )

    def _is_merged_within_a_word(self, piece: str) -> bool:
        """Return whether the piece is a single character or a merge of two pieces within one word.

        This holds for every piece produced by BPE training, but not for unigram pieces or user-defined symbols.
        """
        splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        is_bpe_piece = len(piece) == 1 or any(
            left in self._pieces and right in self._pieces for left, right in splits
        )
        return is_bpe_piece and " " not in piece.lstrip(" ")
