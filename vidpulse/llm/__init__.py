"""Operations that prepare text corpora for training language models.

Each module holds one operation on DataFrames; `jobs` applies them to the tables of a
data folder.  Nothing else in the library depends on this subpackage.
"""
