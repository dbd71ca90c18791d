"""Writers for live targets: a search index and an HTTP document store.

Both take the same rows the Parquet targets take, so a feed switches target
by switching its writer.

* Search index: options for the index connector, appending by default or
  upserting on an id field.
* Document store: each partition posts its documents in bounded chunks to the
  store's document API with ``overwriteMode=replace``.  Documents carry their
  stable ``_key``, so a retried task or micro-batch replaces the same
  documents instead of adding new ones.  The HTTP call goes through a
  ``transport`` function, which tests replace with a recorder.
"""

from __future__ import annotations

import base64
import json
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..sources.search_service import INDEX_FORMAT

DEFAULT_CHUNK = 1_000


def index_write_options(connection: dict, index: str, id_field: str | None = None, operation: str | None = None,
                        auto_create: bool = False, batch_entries: int = DEFAULT_CHUNK) -> dict:
    """Writer options for ``index``.

    Without ``id_field`` documents are appended and the service assigns ids,
    so equal rows stay separate documents.  With it, ``operation`` defaults to
    ``upsert`` keyed by that field.  ``auto_create`` lets the service create a
    missing index from the first documents.
    """
    if not index:
        raise ValueError("an index write needs the index name")
    op = operation or ("upsert" if id_field else "index")
    if op in ("upsert", "update") and not id_field:
        raise ValueError(f"operation {op!r} needs an id field")
    opts = dict(connection, **{
        "es.resource": index,
        "es.write.operation": op,
        "es.index.auto.create": str(auto_create).lower(),
        "es.batch.size.entries": str(int(batch_entries)),
    })
    if id_field:
        opts["es.mapping.id"] = id_field
    return opts


def write_index(df: DataFrame, options: dict) -> None:
    """Append ``df`` to the index named in ``options``."""
    df.write.format(INDEX_FORMAT).options(**options).mode("append").save()


@dataclass(frozen=True)
class DocumentStore:
    """Where documents go: the store's base URL, database and credentials."""
    url: str
    database: str
    user: str = ""
    password: str = ""

    def __repr__(self) -> str:
        return f"DocumentStore(url={self.url!r}, database={self.database!r}, user={self.user!r})"

    def headers(self) -> dict:
        h = {"Content-Type": "application/json"}
        if self.user:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
            h["Authorization"] = f"Basic {token}"
        return h

    def endpoint(self, path: str, **query) -> str:
        base = f"{self.url.rstrip('/')}/_db/{urllib.parse.quote(self.database, safe='')}{path}"
        return f"{base}?{urllib.parse.urlencode(query)}" if query else base


def http_transport(method: str, url: str, headers: dict, body: bytes | None, timeout: float = 60.0):
    """Send one HTTP request; returns (status, response body)."""
    req = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()


def _check(status: int, body: bytes, what: str, accept=(200, 201, 202)) -> None:
    if status not in accept:
        raise RuntimeError(f"{what} failed with HTTP {status}: {body[:500]!r}")


def ensure_store_collection(store: DocumentStore, collection: str, transport=http_transport) -> None:
    """Create the database, then the collection, each only when missing (409 means it exists)."""
    root = f"{store.url.rstrip('/')}/_db/_system/_api/database"
    status, body = transport("POST", root, store.headers(), json.dumps({"name": store.database}).encode())
    _check(status, body, f"creating database {store.database!r}", accept=(200, 201, 409))
    status, body = transport("POST", store.endpoint("/_api/collection"), store.headers(),
                             json.dumps({"name": collection}).encode())
    _check(status, body, f"creating collection {collection!r}", accept=(200, 201, 409))


def post_documents(texts, store: DocumentStore, collection: str, transport=http_transport,
                   chunk: int = DEFAULT_CHUNK) -> int:
    """Post JSON document texts in chunks of at most ``chunk``; returns how many were sent.

    Each chunk is one request whose body is the JSON array of the documents,
    written from their text without parsing them again.  A chunk with any
    failed document raises, failing the task so Spark retries it.
    """
    url = store.endpoint(f"/_api/document/{urllib.parse.quote(collection, safe='')}",
                         overwriteMode="replace", silent="false")
    sent = 0
    batch: list[str] = []

    def flush():
        status, body = transport("POST", url, store.headers(), ("[" + ",".join(batch) + "]").encode())
        _check(status, body, f"inserting into {collection!r}")
        failed = [r for r in json.loads(body or b"[]") if isinstance(r, dict) and r.get("error")]
        if failed:
            raise RuntimeError(f"{len(failed)} documents rejected by {collection!r}: {failed[0]}")

    for text in texts:
        if text is None:
            continue
        batch.append(text)
        if len(batch) >= chunk:
            flush()
            sent += len(batch)
            batch = []
    if batch:
        flush()
        sent += len(batch)
    return sent


def write_documents(df: DataFrame, store: DocumentStore, collection: str, column: str = "document",
                    transport=http_transport, chunk: int = DEFAULT_CHUNK) -> None:
    """Write the JSON documents in ``column`` to the store from every partition.

    Nothing passes through the driver: each task streams its own rows out in
    chunks of ``chunk`` documents.
    """
    def send(rows):
        post_documents((r[0] for r in rows), store, collection, transport, chunk)

    df.select(column).foreachPartition(send)
