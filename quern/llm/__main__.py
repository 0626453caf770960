"""``python -m quern.llm corpus <job> ...`` runs one of the corpus jobs."""

from quern.cli import main
from quern.llm import jobs

if __name__ == "__main__":
    main(available={"corpus": jobs})
