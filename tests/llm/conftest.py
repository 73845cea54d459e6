from collections.abc import Iterator

import pytest

# Size limits low enough for a few hundred documents to exercise the code paths meant for billions.
TINY_LIMITS = {
    "molspark.llm.pigeonhole.SLICE_ENTRIES": 4,
    "molspark.llm.repeated_substrings.BUCKET_PIECES": 3,
    "molspark.llm.repeated_substrings.BIN_ANCHORS": 50,
    "molspark.llm.line_templates.LEAF_WORDS": 100,
}


@pytest.fixture(params=["usual", "tiny"])
def limits(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    if request.param == "tiny":
        request.getfixturevalue("tight")
        for name, value in TINY_LIMITS.items():
            monkeypatch.setattr(name, value)
    yield
