"""The jobs: one function per query, taking (spark, folder_of_tables) and returning a DataFrame."""
