"""Input tables for the corpus queries."""

from pyspark.sql import DataFrame

from streetledger.sources.inputs import Inputs
from streetledger.sources.warehouse import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = TableSpec("benchmark", {"item_id": "bigint", "text": "string"})
WEB_PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


class Corpus(Inputs):
    """Reader for a directory that stores each corpus table as ``<name>.parquet``."""

    @property
    def documents(self) -> DataFrame:
        """Text documents, with their language if known."""
        return self.read(DOCUMENTS)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self.read(BENCHMARK)

    @property
    def web_pages(self) -> DataFrame:
        """Crawled pages with their URLs."""
        return self.read(WEB_PAGES)

    @property
    def conversations(self) -> DataFrame:
        """Chat conversations, one row per turn."""
        return self.read(CONVERSATIONS)
