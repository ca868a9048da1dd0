"""``python -m streetledger.llm``: run a corpus query over a folder of input tables."""

from streetledger import cli
from streetledger.catalog import collect_queries
from streetledger.llm import queries

if __name__ == "__main__":
    cli.run("streetledger.llm", collect_queries(queries).values())
