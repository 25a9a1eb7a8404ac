"""Fixtures for the third-party tokenizers used as references for the token operators."""

import base64
import re

import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from gridwear.llm.pretokens import resolve_tokenizer_path
from gridwear.llm.queries import PIECE_FILE, RANK_FILE, TOKENIZER_FILE

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def tiktoken_encoder():
    def load_encoder(name=RANK_FILE):
        with open(resolve_tokenizer_path(name), "rb") as rank_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, rank_file)
            }
        encoding = Encoding(
            name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    return load_encoder


@pytest.fixture(scope="session")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="session")
def both_tokenisations():
    """Return a function that encodes a text as (ID, bytes) tokens with both libraries.

    Both token lists are empty if either tokenization does not round-trip.
    """
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    sp_model = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_FILE))
    with open(resolve_tokenizer_path(RANK_FILE), "rb") as rank_file:
        bytes_by_id = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, rank_file)
        }

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    def tokenize(text):
        prefixed = " " + (text or "")
        a = [
            (token_id, bytes_by_id[token_id])
            for token_id in tokenizer.encode(prefixed, add_special_tokens=False).ids
        ]
        b = [
            (token_id, piece_to_bytes(sp_model.id_to_piece(token_id)))
            for token_id in sp_model.encode(text or "")
        ]
        decoded = {b"".join(token for _, token in tokens) for tokens in (a, b)}
        return (a, b) if decoded == {prefixed.encode()} else ([], [])

    return tokenize
