"""Folder listing with text: hidden names, empty files and sub-folders are entries too."""

from farebox.sources.directory import directory_text_scan


def test_scan_lists_direct_entries_only(spark, tmp_path):
    batch = tmp_path / "test" / "batch_000"
    (batch / "nested").mkdir(parents=True)
    (batch / "file1.txt").write_text("hello\nworld\n")
    (batch / "_under.txt").write_text("u")
    (batch / ".hidden").write_text("h")
    (batch / "empty.txt").write_bytes(b"")
    (batch / "script.py").write_text("print('scan')")
    (batch / "nested" / "inner.txt").write_text("not listed")
    # Deliberately invalid UTF-8, made up for the test.
    (batch / "broken.txt").write_bytes(b"ok\xff")
    (tmp_path / "test" / "other").mkdir()
    rows = {(r.folder, r.name): r.content for r in directory_text_scan(spark, str(tmp_path)).collect()}
    assert set(rows) == {("test/batch_000", n) for n in
                         ("file1.txt", "_under.txt", ".hidden", "empty.txt", "nested", "broken.txt")}
    assert rows[("test/batch_000", "file1.txt")] == "hello\nworld\n"
    assert rows[("test/batch_000", "empty.txt")] == ""
    assert rows[("test/batch_000", "nested")] is None
    assert rows[("test/batch_000", "broken.txt")].startswith("ok")
