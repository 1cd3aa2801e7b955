"""A stand-in for a search index: keeps bulk requests as local files and answers like an index would."""

from __future__ import annotations

import gzip
import json
import os
import uuid


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    return path[len("file:"):] if path.startswith("file:") else path


class FolderTransport:
    """Writes each bulk request to a gzip file in ``folder`` (a local or
    mounted path seen by every executor)."""

    def __init__(self, folder: str, index: str):
        if "://" in folder.replace("file:///", "/"):
            raise ValueError("FolderTransport needs a mounted path, not a remote URI")
        self.folder, self.index = local_path(folder), index

    def send(self, ids: list[str], docs: list[str]) -> list[tuple[int | None, str | None]]:
        os.makedirs(os.path.join(self.folder, self.index), exist_ok=True)
        results, body = [], []
        for doc_id, doc in zip(ids, docs):
            try:
                ok = isinstance(json.loads(doc), dict)
            except (TypeError, ValueError):
                ok = False
            if ok:
                body.append(json.dumps({"index": {"_id": doc_id}}))
                body.append(doc)
                results.append((201, None))
            else:
                results.append((400, "mapper_parsing_exception: not a JSON object"))
        name = os.path.join(self.folder, self.index, f"bulk-{uuid.uuid4().hex}.ndjson.gz")
        with gzip.open(name, "wt", encoding="utf-8") as f:
            f.write("\n".join(body) + ("\n" if body else ""))
        return results
