"""Labelled findings for bootstrapping the secret scanner before reviewed findings are available.

There are two sources. Candidates in a corpus sample are labelled heuristically where a pattern is unambiguous.
Synthetic credentials in common formats, and benign look-alikes, are inserted into passages of that sample and
labelled by construction. Reviewed findings have the same schema and can be added with a union.
"""

import base64
import random
import re
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.corpus import sample_texts
from changewatch.llm.secret_network import Candidate
from changewatch.llm.secret_scan import find_candidates

_SCHEMA = pa.schema(
    {**dict.fromkeys(Candidate._fields, pa.string()), "is_secret": pa.bool_()}
)
_SEED = 0
_PASSAGE_CHARS = 60
_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Common prose and configuration words that supplement the corpus vocabulary.
_COMMON_WORDS = (
    "account application backup build cache client config connection content customer data default deploy document "
    "example factory handler image index internal library mail manager message module network order output page "
    "production project release report request resource server service session settings storage system test update "
    "user value version window worker"
).split()
# Common credential variable names, and the prefixes of well-known token formats.
_SECRET_NAMES = "password passwd pwd db_pass secret secret_key token api_key access_key auth".split()
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "SG.",
)

# Positive examples: the secret is the part between the two pipe characters.
_SECRET_LINE_TEMPLATES = (
    '{name} = "|{token}|"',
    "{name}=|{token}|",
    '"{name}": "|{token}|",',
    "{name} = '|{password}|'",
    '"{name}": "|{password}|",',
    "{name}: |{password}|",
    "{name}=|{password}|",
    "{name}: |{hex}|",
    '{name} = "|{hex}|"',
    "Authorization: Bearer |{token}|",
    "{scheme}://{word}:|{password}|@{word}.example.com/{word}",
    "|{token}|",
    "|{token}|",
    '"|{token}|"',
)
# Hard negatives: similar-looking lines that contain no secret.
_BENIGN_LINE_TEMPLATES = (
    '{name} = "{placeholder}"',
    "{name}: {placeholder}",
    "{name}={placeholder}",
    "{name} = {word}.get{Word}()",
    "{word}_key: {word}_{word}",
    "{label}: {Word}{word}",
    "{label}: {word}{word}",
    "{scheme}://{word}:{placeholder}@{word}.example.com/{word}",
    "commit {hex}",
    "sha256: {hex}",
    "{uuid}",
    "{digits}",
    "{word}{word}.{number}@{word}{number}.example.com",
    "{word}{number}.{word}.{suffix}",
    "https://{word}.example.org/{word}/{number}/{word}-{word}",
    "/{word}/{word}/{word}_{number}.{suffix}",
    "{word}{Word}{Word}{Word}",
    "{Word}{Word}{Word}{number}",
    "{word}_{word}_{word}_{number}",
    "{word}-{word}-{number}.{number}.{number}",
    "20{number}-{number}-{number}T{number}-{number}-{number}Z",
)


def bootstrap_findings(
    docs: DataFrame, max_sample_bytes: int = 2 << 20, n_synthetic_lines: int = 12_000
) -> DataFrame:
    """Return ``(kind, before, value, after, is_secret)`` from about ``max_sample_bytes`` of text sampled from ``docs``.

    An empty corpus yields only synthetic findings, with common words as their context.
    """
    # Texts with an assignment are rare but contain most of the findings, so they get half of the sample.
    sample = sample_texts(
        docs.select("text", F.col("text").contains("=").alias("label")),
        max_sample_bytes // 2,
    )
    texts = sample.toArrow()["text"].combine_chunks().sort()
    findings = [
        *_label_findings_heuristically(texts),
        *_generate_synthetic_findings(texts.to_pylist(), n_synthetic_lines),
    ]
    records = [
        {**candidate._asdict(), "is_secret": is_secret}
        for candidate, is_secret in findings
    ]
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def _label_findings_heuristically(texts: pa.Array) -> Iterator[tuple[Candidate, bool]]:
    """Label access keys and assigned values with 3+ digit runs as secrets, and email address parts as benign."""
    for _, _, candidate in find_candidates(texts):
        if candidate.kind == "access" or (
            candidate.kind == "assign"
            and len(re.findall("[0-9]+", candidate.value)) > 2
        ):
            yield candidate, True
        elif (
            candidate.kind == "opaque"
            and ":" not in candidate.before
            and "@" in candidate.before[-1:] + candidate.after[:1]
        ):
            yield candidate, False


def _generate_synthetic_findings(
    texts: Sequence[str], n_lines: int
) -> Iterator[tuple[Candidate, bool]]:
    """Insert synthetic lines into passages of ``texts``, and label the candidates that the scanner finds in them."""
    corpus_text = " ".join([*texts, *_COMMON_WORDS])
    generator = _SyntheticLineGenerator(corpus_text)
    passages = []
    labelled_spans = []
    for _ in range(n_lines):
        is_secret = generator.random.random() < 0.45
        prefix, value, suffix = (
            generator.secret_line()
            if is_secret
            else ("", generator.harmless_line(), "")
        )
        before, after = generator.surroundings()
        passages.append(before + prefix + value + suffix + after)
        labelled_spans.append(
            (len(before + prefix), len(before + prefix + value), is_secret)
        )
    for row, span, candidate in find_candidates(pa.array(passages, pa.string())):
        start, end, is_secret = labelled_spans[row]
        if span.start < end and start < span.end:
            yield candidate, is_secret


class _SyntheticLineGenerator:
    """Fills line templates with random values, dispatching each field to its ``_<field>`` method."""

    def __init__(self, corpus_text: str):
        self.random = random.Random(_SEED)
        self._prose = corpus_text
        self._corpus_words = re.findall(r"\b[a-z]{3,}\b", corpus_text)

    def __getitem__(self, field: str) -> str:
        return (
            self._word().capitalize()
            if field == "Word"
            else getattr(self, f"_{field}")()
        )

    def secret_line(self) -> list[str]:
        return [
            part.format_map(self)
            for part in self.random.choice(_SECRET_LINE_TEMPLATES).split("|")
        ]

    def harmless_line(self) -> str:
        line = self.random.choice(_BENIGN_LINE_TEMPLATES).format_map(self)
        return line.upper() if self.random.random() < 0.15 else line

    def surroundings(self) -> tuple[str, str]:
        """Return context to put before and after a line. Either side may be empty, to simulate a text boundary."""
        offset = self.random.randrange(len(self._prose))
        separator = self.random.choice("  \n")
        before = self._prose[max(offset - _PASSAGE_CHARS, 0) : offset] + separator
        after = separator + self._prose[offset : offset + _PASSAGE_CHARS]
        return before * (self.random.random() < 0.9), after * (
            self.random.random() < 0.9
        )

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def _word(self) -> str:
        return self.random.choice(
            self.random.choice([_COMMON_WORDS, self._corpus_words])
        )

    def _name(self) -> str:
        name = self.random.choice(["", f"{self._word()}_"]) + self.random.choice(
            _SECRET_NAMES
        )
        return self.random.choice(
            [name, name, name.upper(), name.title().replace("_", "")]
        )

    def _token(self) -> str:
        variants = (
            self.random.choice(_TOKEN_PREFIXES)
            + self._characters(_ALPHANUMERIC, 20, 48),
            self._characters(_ALPHANUMERIC, 16, 64),
            self._characters(_ALPHANUMERIC + "-_", 20, 64),
            self.random.choice(["AKIA", "ASIA", ""])
            + self._characters(string.ascii_uppercase + string.digits, 16, 24),
            base64.b64encode(
                self.random.randbytes(self.random.randint(16, 48))
            ).decode(),
            "eyJ" + ".".join(self._characters(_ALPHANUMERIC, 16, 40) for _ in range(3)),
        )
        return self.random.choice(variants)

    def _password(self) -> str:
        leet_word = self._word().capitalize().translate(str.maketrans("aeios", "@3105"))
        variants = (
            self._characters(_ALPHANUMERIC + "!#$%&*^~", 8, 24),
            self._characters(_ALPHANUMERIC, 8, 16),
            self.random.choice([leet_word, self._word().capitalize()])
            + self._number()
            + self.random.choice("!#$%*"),
        )
        return self.random.choice(variants)

    def _placeholder(self) -> str:
        name = self._name()
        masks = ("x" * self.random.randint(8, 32), "*" * self.random.randint(8, 16))
        lookups = (
            f"${{{name.upper()}}}",
            f"${name.upper()}",
            f"{{{{{name}}}}}",
            f"os.environ[{name.upper()}]",
        )
        return self.random.choice(
            [
                *masks,
                *lookups,
                f"<{name}>",
                f"your_{name}_here",
                name,
                "<REDACTED>",
                "<SECRET>",
            ]
        )

    def _hex(self) -> str:
        return self._characters(_HEX, 24, 64)

    def _uuid(self) -> str:
        return str(uuid.UUID(bytes=self.random.randbytes(16), version=4))

    def _number(self) -> str:
        return self._characters(string.digits, 1, 3)

    def _digits(self) -> str:
        return self._characters(string.digits, 16, 22)

    def _label(self) -> str:
        return self.random.choice(
            ["Author", "Keywords", "Passage", "key", "authority", "password", "Token"]
        )

    def _scheme(self) -> str:
        return self.random.choice(
            ["https", "ftp", "postgres", "mysql", "redis", "amqp"]
        )

    def _suffix(self) -> str:
        return self.random.choice(
            ["com", "org", "net", "html", "json", "png", "tar.gz"]
        )
