import pyarrow as pa
import pytest

from footfall.llm.words import hash_words, hash_strings
from tests.llm.support import edge_case_documents, split_words


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
@pytest.mark.parametrize(
    "part", [slice(None), slice(0), slice(3), slice(4, None)], ids=str
)
def test_hash_words_matches_hash_strings_on_split_words(kind, part):
    texts = [text for _, text in edge_case_documents()]
    texts += [
        "Z".join(map(chr, range(300))),
        " ".join("w" * size for size in range(40)),
    ]
    hashes, word_counts = hash_words(pa.array(texts, kind)[part])
    words_by_doc = [split_words(text) for text in texts[part]]
    words = pa.array(
        [word for doc_words in words_by_doc for word in doc_words], pa.string()
    )
    assert word_counts.tolist() == [len(doc_words) for doc_words in words_by_doc]
    assert hashes.tolist() == hash_strings(words).tolist()
