"""Entry point for ``python -m mentionmesh`` and ``spark-submit``."""

from mentionmesh.cli import main

if __name__ == "__main__":
    main()
