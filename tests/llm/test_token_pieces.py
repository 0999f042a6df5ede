"""Token ids by pieces against the tokenizers library on whole texts."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from statline.llm.token_pieces import PieceEncoder, read_spec


def test_new_words_are_encoded_together_with_the_same_ids(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encoder, handed = Tokenizer.from_file(path), PieceEncoder(read_spec(path)), []

    class Counted:
        def encode_batch_fast(self, texts, **settings):
            handed.extend(texts)
            return whole.encode_batch_fast(texts, **settings)

    monkeypatch.setattr(encoder, "tokenizer", Counted())
    # Texts made up for the test.
    words = " ".join(f"wo{chr(97 + i % 26)}{chr(97 + i // 26)}rd" for i in range(600))
    odd = ["", " ", "a  b\n c\t\td 　é 漢字, x.y 12's don't\x1c \x1cq", "\n\n end  ", "it <|endoftext|> is", " \x00 ñ  z"]
    for texts in ([words], odd, [words, *odd]):
        ids, counts = encoder.token_ids(texts)
        expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]
        assert len(handed) < 100, "words are not handed over one by one"
