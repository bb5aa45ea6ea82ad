"""Column expressions, size-checked joins and global ordering shared by the operators."""
