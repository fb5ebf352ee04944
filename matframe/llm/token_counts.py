"""Token counts under a unigram vocabulary, computed once per shared prefix.

The distinct pre-tokens of a slice of texts are visited in sorted order, which
walks their trie depth first.  The best segmentation of each prefix is kept on
a stack, so words that begin alike share that work.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from matframe.llm.texts import map_texts
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

SPACE = "▁"
#: Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def load_pieces(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece file.

    The file lists pieces by falling frequency, so the n-th gets Zipf's share.
    Control pieces and single bytes take no part in matching.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (n + 1) for n in range(len(pieces))))
    return {piece: -math.log(n + 1) - total for n, piece in enumerate(pieces)}


def count_words(words: list[str], pieces: dict[str, float]) -> dict[str, tuple[int, float]]:
    """Tokens and log-probability of the best segmentation of each word.

    A character outside the vocabulary costs one token per UTF-8 byte.
    """
    reach: dict[str, int] = {}
    for piece in pieces:
        reach[piece[-1]] = max(reach.get(piece[-1], 0), len(piece))
    rare = min(pieces.values(), default=0.0) - 10
    out, before = {}, ""
    score, count = [0.0], [0]
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best, tokens = score[end - 1] + rare * size, count[end - 1] + size
            for start in range(max(0, end - reach.get(word[end - 1], 0)), end):
                value = pieces.get(word[start:end])
                if value is not None and score[start] + value > best:
                    best, tokens = score[start] + value, count[start] + 1
            score.append(best)
            count.append(tokens)
        out[word] = (count[-1], score[-1])
        before = word
    return out


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Unigram token count of every whole text of ``docs`` (doc_id, text).

    Each stretch between single spaces is one pre-token that begins with a
    word mark.  Returns doc_id, n_words, n_tokens and log_probability.  A null
    or empty text has none of them.
    """
    table = docs.sparkSession.sparkContext.broadcast({"pieces": load_pieces(vocabulary), "words": {}})

    def count(texts):
        known = table.value["words"]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [text.split(" ") if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(known)
        marked = count_words([SPACE + w for w in new], table.value["pieces"])
        known.update((w[1:], found) for w, found in marked.items())
        totals = np.zeros((len(texts), 2))
        for i, words in enumerate(split):
            if words:
                totals[i] = np.array(list(map(known.__getitem__, words))).sum(0)
        return [len(words) for words in split], totals[:, 0].astype(np.int64), totals[:, 1]

    return map_texts(docs, count, "n_words bigint, n_tokens bigint, log_probability double")
