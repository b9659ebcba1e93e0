"""In-memory reference implementation of the Merkle manifest, built level by level."""

import hashlib

from tallyrail.llm.manifest import DOCUMENT_FIELDS


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row[name] for name in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)]
        )
    return levels


def get_proof_path(levels: list[list[str]], leaf_index: int) -> list[tuple[str, str]]:
    """Return the (left, right) sibling hashes at each level, with an empty string where there is no sibling."""
    path_nodes = (
        (level, leaf_index >> height) for height, level in enumerate(levels[:-1])
    )
    return [
        (level[i - 1], "") if i % 2 else ("", "".join(level[i + 1 : i + 2]))
        for level, i in path_nodes
    ]


def compute_root_from_path(node: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        node = digest(left, node, right)
    return node


def build_reference_manifest(rows: list[dict]) -> list[dict]:
    """Return each ``row`` with its ``leaf``, ``subroot`` and ``root`` hashes and its proof ``path``."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"], leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    subtrees = [build_tree_levels(list(map(leaf_of, group))) for group in groups]
    top_tree = build_tree_levels([subtree[-1][0] for subtree in subtrees])
    return [
        {
            "row": row,
            "leaf": subtree[0][leaf_index],
            "subroot": subtree[-1][0],
            "root": top_tree[-1][0],
        }
        | {
            "path": get_proof_path(subtree, leaf_index)
            + get_proof_path(top_tree, group_index)
        }
        for group_index, (group, subtree) in enumerate(zip(groups, subtrees))
        for leaf_index, row in enumerate(group)
    ]
