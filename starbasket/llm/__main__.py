from starbasket.cli import main
from starbasket.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
