"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents and returns one; none needs the
rest of the library beyond its general readers. ``jobs`` holds one function per
job, ``(spark, folder_of_input_tables) -> DataFrame``.
"""
