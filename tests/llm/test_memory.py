import subprocess
import sys
from pathlib import Path

# Retain every hundredth block to fragment the heap, so the allocator cannot simply shrink it.
WORKER_SCRIPT = """
from pathlib import Path
from clicktide.llm.memory import releasing_memory

def resident_pages():
    return int(Path("/proc/self/statm").read_text().split()[1])

at_first = resident_pages()
blocks = [b"x" * size for size in [50_000] * 2_000]
blocks = blocks[99::100]
print(resident_pages() - at_first)
for _ in releasing_memory([None]):
    print(resident_pages() - at_first)
"""


def test_task_releases_memory_freed_by_earlier_tasks():
    output = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], cwd=Path(__file__).parents[2]
    )
    pages_before, pages_during = map(int, output.split())

    assert pages_during < pages_before / 10
