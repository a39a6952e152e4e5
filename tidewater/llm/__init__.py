"""Operations for preparing text corpora: licence scans, token files, de-duplication, quality, packing, scoring."""
