"""What a worker remembers of texts is bounded, and forgetting doesn't change the ids."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from speakline.llm import tokens


def test_encoded_pieces_are_not_kept_as_text(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 6)
    monkeypatch.setattr(tokens, "MAX_WORDS", 4)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = tokens.TextEncoder(file), Tokenizer.from_file(file)
    for text in ["one two three, four", "two five six seven eight", "one nine, ten two", "four  six\n seven", "one two three, four"]:
        ids, counts = encoder.encode([text, None])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids), 0]
        assert not encoder.new


def test_pieces_in_use_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 6)
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["one two", "one two three four", "one two five six seven", "eight nine"]:
        encoder.encode([text])
    encoded = []
    monkeypatch.setattr(encoder, "_encode_piece", lambda piece: encoded.append(piece) or b"")
    encoder.encode(["one two three"])
    assert encoded == [" three"]
