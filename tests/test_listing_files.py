"""Listing files with texts over several lines."""

from dealcraft.sources.listing_files import FILE_SCHEMA, read_listing_files
from dealcraft.sources.tables import SPLITS


def test_records_keep_line_breaks_quotes_and_spaces(spark, tmp_path):
    names = [part.split()[0] for part in FILE_SCHEMA.split(", ")]
    for split in SPLITS:
        label = split == "train"
        header = ",".join(names + ["deal_probability"] * label)
        record = '"a","u","r","c","p","k",,"","x"," Title ","one ""two""\r\n\n\\three, ",5.5,1.0,2017-03-28,"Shop",,7.0'
        (tmp_path / f"{split}.csv").write_bytes(f"{header}\n{record}{',0.25' * label}\n".encode())
    rows = {r.split: r for r in read_listing_files(spark, str(tmp_path)).collect()}
    assert set(rows) == set(SPLITS)
    train = rows["train"]
    assert (train.title, train.description) == (" Title ", 'one "two"\r\n\n\\three, ')
    assert (train.param_1, train.param_2, train.param_3, train.image) == (None, None, "x", None)
    assert (train.price, str(train.activation_date), train.deal_probability) == (5.5, "2017-03-28", 0.25)
    assert rows["test"].deal_probability is None
