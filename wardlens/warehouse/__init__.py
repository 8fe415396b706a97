"""Transform raw text rows into a typed star schema: a hospital dimension and two fact tables."""
