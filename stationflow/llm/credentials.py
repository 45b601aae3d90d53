"""Scan a corpus for credentials and use owner counts to distinguish copied examples from live secrets.

An example key from documentation appears under many owners, whereas a real key appears under one, however
often it is repeated. Candidates are matched by regex, and distinct repositories and owners are counted per
value hash across the corpus. Raw secret values never leave the scanning task.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stationflow.llm.tables import document_key, settle, text_of, join_findings
from stationflow.llm.tasks import map_slices


class Detector(NamedTuple):
    """Detection rule for one kind of credential.

    The pattern must be valid in both ``re`` and RE2, with a single capture group for the secret value.
    Matches are leftmost and non-overlapping; values shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    min_length: int = 0


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)
DETECTORS = (
    *BASE_DETECTORS,
    # Published access token prefixes for common services.
    Detector(
        "service",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|hf_|npm_)[\w-]{20,})",
    ),
    Detector("bearer", r"\bBearer +([\w.~+/-]{20,}=*)"),
    Detector("web_token", r"\b(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]{6,})@"),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})-----END",
    ),
)

_PLACEHOLDER = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your[_-]|passw|x{5}",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.5
_CANDIDATES = pa.list_(
    pa.struct(
        [
            ("start", pa.int64()),
            ("detector", pa.int32()),
            ("end", pa.int64()),
            ("kind", pa.string()),
            ("value_start", pa.int64()),
            ("value_end", pa.int64()),
            ("value_sha256", pa.string()),
            ("looks_live", pa.bool_()),
        ]
    )
)


def scan_credentials(
    documents: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add a ``findings`` column with every candidate in the full text, sorted by start offset, then detector order.

    Each finding has a ``kind``; code point offsets for the match (``start``, ``end``) and the secret
    (``value_start``, ``value_end``); ``value_sha256``; the value's corpus-wide ``n_owners`` and
    ``n_repositories``; and the first ``verdict`` that applies:

    - ``example``: found under at least ``min_example_owners`` owners and ``min_example_repos`` repositories.
    - ``placeholder``: has low entropy or contains a word such as "changeme".
    - ``live``: has a single owner.
    - ``shared``: looks live and has multiple owners, but does not meet the example thresholds.

    Null or empty text has no findings. Nulls count as one owner and as one repository per owner, so rows of
    unknown origin cannot make a value an example. Duplicate rows count once and get the same findings. Empty
    input produces empty output. An existing ``findings`` column is replaced; all others pass through.
    """
    matches = map_slices(
        text_of(), partial(_find_candidates, detectors), from_arrow_type(_CANDIDATES)
    )
    scanned = documents.select(
        document_key().alias("key"),
        col(owner_col).cast("string").alias("owner"),
        col(repository_col).cast("string").alias("repository"),
        matches.alias("found"),
    )
    candidates = settle(
        scanned.select("key", "owner", "repository", inline("found")),
        "credential-candidates",
    )

    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    owners_by_value = (
        occurrences.groupBy("value_sha256", "owner").count().groupBy("value_sha256")
    )
    value_counts = owners_by_value.agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repos),
            "example",
        )
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    # Materialise both sides of the join so Spark can split partitions skewed by a very common value.
    with_counts = candidates.join(
        settle(value_counts, "credential-spread"), "value_sha256"
    )
    finding = struct(
        *_CANDIDATES.value_type.names,
        "n_owners",
        "n_repositories",
        verdict.alias("verdict"),
    )
    findings = with_counts.groupBy("key").agg(sort_array(collect_set(finding)))
    scanned = join_findings(documents.drop("findings"), findings, "findings")
    return scanned.withColumn("findings", coalesce("findings", array()))


def _find_candidates(detectors: Sequence[Detector], texts: pa.Array) -> pa.Array:
    """Return each text's candidates. Prefilter with Arrow's linear-time matcher so Python scans only matching texts."""
    candidates = [[] for _ in range(len(texts))]
    for detector_idx, (kind, pattern, min_length) in enumerate(detectors):
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    digest = hashlib.sha256(match[1].encode()).hexdigest()
                    value_fields = (*match.span(1), digest, _is_likely_secret(match[1]))
                    candidates[row].append(
                        (match.start(), detector_idx, match.end(), kind, *value_fields)
                    )
    return pa.array(candidates, _CANDIDATES)


def _is_likely_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_BITS_PER_CHARACTER and not _PLACEHOLDER.search(value)
