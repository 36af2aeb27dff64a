"""Token alignment against a plain version, on texts made up for the tests."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtline.llm import alignment, tokens
from tests.llm.test_odd_tables import documents, prose

TEXTS = [prose(50, 60), prose(51, 50) + "\n\n  indented\tline  ", prose(50, 60), "", None, " ", "   ", "a", "é ñandú x 　 日本語 テキスト हिन्दी पाठ",
         "<|endoftext|> and </s> <unk>", "the▁mark", "the the the the the", "👍 ok 👍👍", "x\r\n y  z", "\x00 \x7f a", "don't I'll\n 'tis  1,234.50"]


class Plain:
    """Aligns whole texts byte by byte, as the definition reads."""

    def __init__(self):
        from sentencepiece import SentencePieceProcessor

        self.a = Tokenizer.from_file(tokens.tokenizer_file())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokens.tokenizer_file(name=tokens.PIECES))
        ranks = tokens.read_vocabulary(tokens.tokenizer_file())[0]
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = tokens.read_pieces(tokens.tokenizer_file(name=tokens.PIECES))[1]

    def groups(self, text):
        if not text:
            return []
        whole = (" " + text).encode()
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(self.bytes_a[i] for i in a) != whole or b"".join(self.bytes_b[i] for i in b) != whole:
            return []
        ends_a = np.cumsum([len(self.bytes_a[i]) for i in a]).tolist()
        ends_b = np.cumsum([len(self.bytes_b[i]) for i in b]).tolist()
        found, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            found.append((a[i:k], b[j:m]))
            i, j = k, m
        return found

    def rows(self, texts):
        aligned = [self.groups(text) for text in texts]
        count = Counter((a[-1], b[-1]) for groups in aligned for a, b in groups)
        best = defaultdict(int)
        for (_, b), n in count.items():
            best[b] = max(best[b], n)
        for groups in aligned:
            links = [(a[-1], b[-1]) for a, b in groups]
            yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                   ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups), len(links),
                   sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links))


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_alignment_equals_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_ROWS", block)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(2)
    found = sorted(alignment.align(rows).collect())
    assert [tuple(row)[1:] for row in found] == list(Plain().rows(TEXTS))


def test_alignment_of_odd_and_of_no_rows(spark):
    for docs in (documents(spark), documents(spark, rows=False)):
        assert alignment.align(docs).count() == docs.count()


def test_words_are_tokenized_as_in_their_text():
    plain = Plain()
    a, b = alignment.sides(tokens.read_vocabulary(tokens.tokenizer_file()), tokens.read_pieces(tokens.tokenizer_file(name=tokens.PIECES)))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(" \n\taé 　'1.日▁"), st.characters(codec="utf-8")), min_size=1))
    def check(text):
        data = np.frombuffer((" " + text).encode(), np.uint8)
        words = tokens.distinct_words(data, tokens.word_starts(data, np.array([0, len(data)])))
        order, known = words[0], words[1].to_pylist()
        for side, whole in ((a, plain.a.encode(" " + text, add_special_tokens=False).ids), (b, plain.b.encode(text))):
            found = side.encode(known)
            assert [i for k in order for i in found[k]] == whole

    check()


def test_bitmaps_keep_documents_and_counts():
    pick = np.random.default_rng(0)
    key, count = np.unique(np.concatenate([pick.integers(0, 40 * 500, 3000), np.arange(500)]), return_counts=True)
    pair, planes = alignment.bitmaps_of(key // 500, key % 500, count, 500)
    size = np.full(len(pair), 500)
    row, document, weight = alignment.members(planes, size)
    total = np.zeros((40, 500), int)
    np.add.at(total, (pair[row], document), weight)
    want = np.zeros((40, 500), int)
    want[key // 500, key % 500] = count
    assert (total == want).all()
    documents, links = alignment.popcounts(planes, size)
    assert (documents == (want > 0).sum(1)[pair]).all() and (links == want.sum(1)[pair]).all()
    assert len({len(x) for x in planes.flatten().to_pylist()} & {63}) == 1  # pair 0 is in every document


def test_long_runs_of_blanks_are_tokenized():
    encode = tokens.encoder(tokens.read_vocabulary(tokens.tokenizer_file()))
    text = "a" + " " * 1_000_000 + "b"
    assert len(encode(text)) > 1 and encode("a  b") == Tokenizer.from_file(tokens.tokenizer_file()).encode("a  b").ids


def test_ids_in_arrays_equal_the_tokenizers():
    # Made-up texts that mix contractions, blanks of several kinds, digits and marks.
    parts = ["'s", "'", "'re", "'LL", " ", "  ", "\n", "\t", "\u00a0", "a", "Zb", "7", "!", "\u00e9", "\u4e2d", " '", " 's", "\u0301", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    texts = ["", "a" + " " * 20_000 + "b", *("".join(rng.choice(parts, 30)) for _ in range(2_000))]
    encode = tokens.encoder(tokens.read_vocabulary(tokens.tokenizer_file()), arrays=True)
    model = Tokenizer.from_file(tokens.tokenizer_file())
    for text in texts:
        ids = encode(text)
        assert ids.dtype == np.uint32 and ids.tolist() == model.encode(text, add_special_tokens=False).ids
