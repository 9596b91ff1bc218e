"""Concrete jobs over the retail star: each takes (spark, source folder)."""
