import base64

from dealcraft.sources import image_files
from dealcraft.sources.image_files import image_file_ingest

# A PNG file of one row with a red and a blue pixel.
RED_BLUE = base64.b64decode("iVBORw0KGgoAAAANSUhEUgAAAAIAAAABCAIAAAB7QOjdAAAADUlEQVR4nGP4zwAE/wEHAAH/4iOeWQAAAABJRU5ErkJggg==")


def test_files_are_decoded_by_content(spark, tmp_path):
    folder = tmp_path / "pictures"
    (folder / "a b").mkdir(parents=True)
    # File contents made up for the test: sound, cut before the pixels, no image at all, and empty.
    for name, content in {"a b/50%+.jpg": RED_BLUE, "cut.png": RED_BLUE[:35], "text.png": b"no image", "empty.png": b""}.items():
        (folder / name).write_bytes(content)
    pixels, quarantine = str(tmp_path / "pixels"), str(tmp_path / "quarantine")
    rows = image_file_ingest(spark, str(folder), pixels, quarantine).collect()
    assert [(r.path, r.width, r.height, r.channels, bytes(r.pixels), r.file_bytes) for r in rows] == \
        [("a b/50%+.jpg", 2, 1, 3, bytes([255, 0, 0, 0, 0, 255]), len(RED_BLUE))]
    assert {r.path: r.reason for r in spark.read.parquet(quarantine).collect()} == \
        {"cut.png": "no readable image", "text.png": "no readable image", "empty.png": "empty file"}


def test_many_files_are_decoded_in_several_jobs(spark, tmp_path, monkeypatch):
    folder = tmp_path / "pictures"
    names = [f"{a}/{b}/{i}[x]{{y}}.png" for a in "ab" for b in "cd" for i in range(3)]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(RED_BLUE)
    planned = []
    decode = image_files.decode_image_files
    monkeypatch.setattr(image_files, "FILES_AT_ONCE", 3)
    monkeypatch.setattr(image_files, "decode_image_files", lambda s, f, paths: planned.append(len(paths)) or decode(s, f, paths))
    pixels = image_file_ingest(spark, str(folder), str(tmp_path / "pixels"), str(tmp_path / "quarantine"))
    assert sorted(r.path for r in pixels.collect()) == sorted(names)
    assert sum(planned) == len(names) and max(planned) < len(names)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 0
