"""Merkle manifest of a corpus: a root digest that commits to every document, and a short inclusion proof for each.

Each group of documents, such as a language, has its own tree. The roots of these trees, the *subroots*,
are the leaves of a top-level tree. Every node is labeled with the interval of leaf ranks it covers,
``first`` to ``last``. Intervals are nested, so a node's parent is the node one level up whose interval
contains its own, and its siblings cover the rest of the parent's interval.

Proofs are propagated from the root down, one level at a time. A node is only joined to its few
children, so there are no hot keys at any group size, and leaf proofs are never shuffled. Texts are
read once.
"""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import flag_key_exists, union_all
from fundarium.operators.numbering import with_preceding_sum
from fundarium.sources.scratch import Scratch

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"


class Manifest(NamedTuple):
    """The ``root`` digest (None for an empty corpus) and two DataFrames that can be published with it.

    ``nodes`` contains group, level (0 for leaves), first, last and digest for the per-group trees.
    ``proofs`` contains each document's doc_id, any passthrough columns, its leaf, subroot and root,
    and its ``proof``: the digests of the left and right siblings at each level up to the root.
    """

    root: str | None
    nodes: DataFrame
    proofs: DataFrame


def _sha256_concat(*cols: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of the concatenated string and string array columns."""
    return F.sha2(F.concat_ws("", *cols), 256)


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is encoded as ``-`` if null, otherwise as ``<UTF-8 byte length>:<value>``."""
    values = (F.col(name).cast("string") for name in fields)
    return _sha256_concat(
        *(
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a ``leaf`` and its ``proof``. It matches the manifest's only if neither was modified."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, siblings: _sha256_concat(
            siblings["left"], digest, siblings["right"]
        ),
    )


def proof_digest(proof: Column) -> Column:
    """Return a single digest of all siblings in a ``proof``, ordered by level and then left to right."""
    return _sha256_concat(
        F.transform(
            proof, lambda siblings: F.concat_ws("", siblings["left"], siblings["right"])
        )
    )


class _MerkleForest:
    """One Merkle tree per ``tree`` value in ``leaves`` (tree, digest, row), with leaves sorted by ``order_by``."""

    def __init__(
        self,
        leaves: DataFrame,
        order_by: Sequence[Column | str],
        fanout: int,
        scratch: Scratch,
    ):
        ranked = with_preceding_sum(
            scratch.keep(leaves), order_by, F.lit(1), "first", scratch, within=["tree"]
        )
        nodes = ranked.select(
            "tree",
            F.lit(0).alias("level"),
            "first",
            F.col("first").alias("last"),
            "digest",
            "row",
        )
        output_scratch = Scratch(leaves.sparkSession)
        self._fanout = fanout
        self._levels = []
        for level in count(1):
            self._levels.append(output_scratch.keep(nodes))
            if self._levels[-1].filter("first > 0").isEmpty():
                break
            nodes = self._parents(self._levels[-1], level)
        self.nodes = union_all(self._levels)

    def _bucket(self, level: int) -> Column:
        """Return the index of the node at ``level`` that covers a row's interval."""
        return F.expr(f"first div {self._fanout**level}L")

    def _parents(self, nodes: DataFrame, level: int) -> DataFrame:
        """Build a parent for each group of sibling ``nodes``, skipping trees already reduced to a single node."""
        sibling_groups = nodes.groupBy("tree", self._bucket(level)).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias(
                "children"
            ),
        )
        return sibling_groups.filter("first > 0 OR size(children) > 1").select(
            "tree",
            F.lit(level).alias("level"),
            "first",
            "last",
            _sha256_concat("children.digest").alias("digest"),
            "children",
        )

    def tops(self) -> DataFrame:
        """Return the root node of each tree."""
        leftmost = self.nodes.filter("first = 0").groupBy("tree")
        return leftmost.agg(
            F.max_by(F.struct(self.nodes.columns), "level").alias("top")
        ).select("top.*")

    def _handed_down(self, parents: DataFrame, level: int) -> DataFrame:
        """Propagate proofs from ``parents`` to their children at ``level``, prepending each child's siblings."""
        nodes = self._levels[level]
        bucket = self._bucket(level + 1)
        parents = parents.withColumn("bucket", bucket).hint("merge").alias("parent")
        same_bucket = "node.tree = parent.tree AND node.bucket = parent.bucket"
        join_condition = F.expr(
            f"{same_bucket} AND parent.first <= node.first AND node.last <= parent.last"
        )

        left = F.filter(
            "parent.children", lambda child: child["last"] < F.col("node.first")
        )["digest"]
        right = F.filter(
            "parent.children", lambda child: child["first"] > F.col("node.last")
        )["digest"]
        proof = F.concat(
            F.array(F.struct(left.alias("left"), right.alias("right"))), "parent.proof"
        )
        joined = (
            nodes.withColumn("bucket", bucket)
            .alias("node")
            .join(parents, join_condition)
        )
        return joined.select(
            *(f"node.{name}" for name in nodes.columns),
            "parent.top",
            proof.alias("proof"),
        )

    def proven_leaves(self, roots: DataFrame) -> DataFrame:
        """Return each leaf with its ``proof`` and its tree's root digest (``top``), given ``roots`` and their proofs."""
        frontier, roots = [], roots.withColumn("top", F.col("digest"))
        for level in reversed(range(len(self._levels))):
            children = (self._handed_down(parents, level) for parents in frontier)
            frontier = [union_all([roots.filter(F.col("level") == level), *children])]
        return frontier[0]


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    fanout: int = 8,
    carry: Mapping[str, Column] | None = None,
) -> Manifest:
    """Build a Merkle manifest over the full ``fields`` of all ``documents``, with one tree per ``group_col`` value.

    A group's leaves are sorted by doc_id. At each level, the digests of every ``fanout`` consecutive
    nodes, and of any remainder however small, are hashed into a parent. The last remaining node, which
    may be a single leaf, is the group's subroot. Subroots are sorted bytewise by group and combined into
    the root in the same way. The ``carry`` expressions are evaluated on each document and passed
    through alongside its proof.

    Every row becomes a leaf, including duplicates. Null is distinct from the empty string in every
    field. Null ids and groups sort first, and ties on id are broken by digest. Texts may have any
    length. Other columns are ignored, and empty input has no root and no proofs.
    """
    if fanout < 2:
        raise ValueError("A node needs room for two children or more")
    spark = documents.sparkSession
    leaves = documents.select(
        F.struct(group_col).alias("tree"),
        leaf_digest(fields).alias("digest"),
        F.struct(
            "doc_id", *(column.alias(name) for name, column in (carry or {}).items())
        ).alias("row"),
        # A unique tiebreaker lets large numbers of identical rows be ranked across multiple tasks.
        F.monotonically_increasing_id().alias("copy"),
    )
    with Scratch(spark) as scratch:
        group_trees = _MerkleForest(
            leaves, ["row.doc_id", "digest", F.xxhash64("row"), "copy"], fanout, scratch
        )
        subroots = group_trees.tops().select(
            F.lit(0).alias("tree"), "digest", F.struct("*").alias("row")
        )
        top_tree = _MerkleForest(subroots, ["row.tree"], fanout, scratch)

    root_node = top_tree.tops().withColumn("proof", F.array().cast(_PROOF_TYPE))
    subroots = Scratch(spark).keep(
        top_tree.proven_leaves(root_node).select(
            "row.*", "proof", F.col("top").alias("root")
        )
    )
    (root,) = subroots.select("root").first() or [None]
    proofs = group_trees.proven_leaves(subroots.drop("root")).withColumn(
        "root", F.lit(root).cast("string")
    )
    return Manifest(
        root,
        group_trees.nodes.select(
            F.col("tree")[group_col].alias("group"), "level", "first", "last", "digest"
        ),
        proofs.selectExpr("row.*", "digest AS leaf", "top AS subroot", "root", "proof"),
    )


def _filter_valid_proofs(proofs: DataFrame, root: str | None) -> DataFrame:
    """Return the ``proofs`` that hash to ``root`` and contain only well-formed digests.

    If arbitrary strings were allowed as siblings, a proof could be forged through a document whose
    text contains the leaf digest. An encoded row always includes a colon or a dash, so a concatenation
    of digests can never be mistaken for one.
    """
    leaf, proof = F.col("leaf"), F.col("proof")
    siblings = F.flatten(
        F.transform(proof, lambda level: F.concat(level["left"], level["right"]))
    )
    is_well_formed = F.forall(
        F.array_append(siblings, leaf), lambda digest: digest.rlike(r"\A[0-9a-f]{64}\z")
    )
    return proofs.filter(
        is_well_formed & (compute_root_from_proof(leaf, proof) == root)
    )


def verify_documents(
    documents: DataFrame,
    proofs: DataFrame,
    root: str | None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Return doc_id and ``verified`` for each row of ``documents``, checking its inclusion under a trusted ``root``.

    ``proofs`` (leaf, proof) may be untrusted. The documents may be any subset of the corpus, in any
    order. Every copy of a duplicate row is verified, and nulls are handled as in ``build_manifest``.
    """
    leaves = documents.select("doc_id", leaf_digest(fields).alias("leaf"))
    return flag_key_exists(
        leaves, _filter_valid_proofs(proofs, root), ["leaf"], "verified"
    ).drop("leaf")
