"""Writers: headerless CSV folders, catalog tables and external SQL databases."""
