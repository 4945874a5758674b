"""Token ids of whole batches of texts from a word-based BPE vocabulary.

A vocabulary whose tokens end with the word lets each word be encoded on its
own. So every distinct word is encoded once for each worker and looked up from
then on, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: How the vocabulary's texts are cut into words; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts word by word and remembers at most ``max_words`` words."""

    def __init__(self, vocabulary: str, max_words: int = 500_000) -> None:
        settings = json.loads(vocabulary)
        splits = (settings["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        if splits[0].get("pattern") != {"Regex": _PATTERN} or settings["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("the vocabulary does not end its tokens with words; encode whole texts instead")
        # Texts are normalized as a whole and cut into words before they get here.
        settings["normalizer"] = None
        settings["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.model._resize_cache(0)  # no word comes twice
        size = self._tokenizer.get_vocab_size()
        self._ends = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._words: dict[str, bytes] = {}
        self._strings: dict[str, bytes] = {}
        self._max_words = max_words

    def _learn(self, strings: list[str]) -> None:
        """Encode strings free of white space that are not known yet."""
        cut = {s: WORDS.findall(s) for s in strings}
        fresh = list(set().union(*cut.values()).difference(self._words))
        for i in range(0, len(fresh), 100):
            group = fresh[i : i + 100]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0].ids, np.uint32)
            ends = (np.flatnonzero(self._ends[ids]) + 1) * 4
            if len(ends) != len(group):
                raise ValueError("a word has no token that ends it")
            data, start = ids.tobytes(), 0
            for word, end in zip(group, ends.tolist()):
                self._words[word] = data[start:end]
                start = end
        for s, words in cut.items():
            self._strings[s] = b"".join([self._words[w] for w in words])

    def encode(self, texts: list[str], last: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): the ids of all texts, each followed by the id ``last``, and where each text's ids begin."""
        if len(self._strings) > self._max_words:
            self._strings.clear()
            self._words.clear()
        # A sigma is lower-cased by itself, not by its place in the word.
        plain = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        split = pc.ascii_split_whitespace(pa.array(plain, pa.large_string()))
        strings = split.flatten().dictionary_encode()
        names = strings.dictionary.to_pylist()
        self._learn([s for s in names if s not in self._strings])
        found = [self._strings[s] for s in names] + [np.uint32(last).tobytes()]
        lengths = np.array([len(f) for f in found]) // 4
        starts = np.cumsum(lengths) - lengths
        bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
        codes = np.insert(strings.indices.to_numpy(zero_copy_only=False), bounds[1:], len(names))
        sizes = lengths[codes]
        ends = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(found), np.uint32)[np.repeat(starts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.append(0, ends[bounds[1:] + np.arange(len(texts))])
