"""Ids of texts that spell out the end-of-text mark, against the tokenizer's own file. The texts are made up for the tests."""

import os

from tokenizers import Tokenizer

from barflow.llm.tokens import encoder


def test_a_spelled_out_end_of_text_has_its_own_id():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("<|endoftext|>", "one <|endoftext|> two", "a<|endoftext|><|endoftext|>\n b", "<|endoftext", ""):
        ids = memoryview(words.encode_marked(text)).cast("I").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
