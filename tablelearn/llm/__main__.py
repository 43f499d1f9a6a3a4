from tablelearn.cli import main
from tablelearn.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
