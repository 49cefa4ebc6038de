"""Reference tokenization of whole texts, using the ``tokenizers`` library directly."""

from functools import cache

import tokenizers

from edgeloom.llm.tokens import Tokenizer


@cache
def library_tokenizer(tokenizer: Tokenizer) -> tokenizers.Tokenizer:
    hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    hf_tokenizer.encode_special_tokens = tokenizer.specials_as_text
    return hf_tokenizer


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return library_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids
