import os
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.fertility import judge_fertility, repeated_lines, repeated_words, script_of


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), max_size=25))
def test_repeated_words_equal_a_search_over_windows(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    assert repeated_words(words) == len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})


def test_repeated_lines_and_scripts():
    assert repeated_lines(b"a\nb\n\n \na\na \n\na") == 2
    assert [script_of(t.encode()) for t in ("", "Café", "Привет мир", "日本語のテキスト", "Γειά σου", "שלום")] == ["latin", "latin", "cyrillic", "cjk", "greek", "semitic"]


def test_verdicts(spark):
    prose = """The river was low that summer, and the boats lay in the mud below the bridge. Nobody minded much. Children walked
    out to the island and came back with stones, feathers and once a rusted lamp that their grandfather said he had lost before the
    war. In September it rained for nine days, the boats rose again, and the lamp went back to its hook beside the kitchen door."""
    # Made-up junk: shouted syllables, and one line again and again.
    junk = " ".join(f"{a}{b}{c}!!" for a in ("NTH", "RSH", "DWH") for b in ("EUA", "IOA", "AEO") for c in ("NTS", "RDH", "WHT", "LYN", "GNT", "SHR", "BLN"))
    rows = [(1, prose), (2, junk), (3, "one line of text\n" * 40), (4, None), (5, ""), (6, prose), (7, "x" * 1_000_000), (8, prose * 300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in judge_fertility(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).collect()}
    assert {i for i, r in got.items() if r.kept} == {1, 6}
    assert {i for i, r in got.items() if r.base_failed} == {3, 4, 5, 7, 8}
    assert got[1].n_words == len(prose.split()) and got[1].word_chars == len("".join(prose.split()))
    assert got[3].n_dup_lines == 39 and got[3].n_repeat_words == 160
    assert judge_fertility(docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_garbled_text_of_other_scripts_is_rejected(spark):
    hindi = """सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और
    परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। गाँव के पास नदी बहती है और बच्चे शाम को वहाँ खेलने जाते हैं। बारिश के दिनों में पुल बंद रहता है, तब लोग नाव से आते हैं।"""
    korean = """모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다.
    강가의 마을에는 오래된 다리가 있고 아이들은 저녁마다 그곳에서 논다. 비가 오는 날에는 다리를 닫기 때문에 사람들은 배를 타고 건너온다. 할머니는 시장에서 생선과 채소를 사고 집으로
    돌아와 따뜻한 국을 끓였다. 우리는 함께 앉아 밥을 먹으며 지난 여름 이야기를 나누었다."""
    # Made-up garbled text: random letters in place of the real ones.
    rng = random.Random(1)
    garbled = ["".join(c if c.isspace() else chr(rng.randint(*span)) for c in t) for t, span in ((hindi, (0x904, 0x939)), (korean, (0xAC00, 0xD7A3)))]
    docs = spark.createDataFrame(list(enumerate([hindi, korean, *garbled])), "doc_id long, text string")
    got = {r.doc_id: r for r in judge_fertility(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).collect()}
    assert [got[i].script for i in range(4)] == ["devanagari", "hangul"] * 2 and not any(r.base_failed for r in got.values())
    assert [got[i].kept for i in range(4)] == [True, True, False, False]
