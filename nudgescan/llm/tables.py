"""Input table definitions for a training corpus."""

from nudgescan.sources.tables import Table

# Document text with language and source metadata.
DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
# Binary (0 or 1) labels for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
# Dense document embeddings.
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
