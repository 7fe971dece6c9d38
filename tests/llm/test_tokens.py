"""Ids put together word by word equal those of whole texts."""

import numpy as np
from tokenizers import Tokenizer

from lamina.llm.tokens import WordEncoder, vocabulary_path


def test_remembered_words_give_the_ids_of_the_whole_text():
    # Made up for the test: case, stops, marks, other scripts and unusual separators.
    texts = ["The end, the End. THE END.. and a.b, x~y ~ 12,5 3.", "", None, "Straße Éa, É. été, İi.", "one\x1ctwo\x1fthree one", "a b c\u0085d, , . ,. a.",
             " ".join(f"Word{i}, word{i}. wörd{i}" for i in range(300))]
    plain = Tokenizer.from_file(vocabulary_path())
    wanted = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoder = WordEncoder(vocabulary_path(), limit=10)
    for _ in range(2):  # the second time all words were known, and forgotten again
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == wanted
