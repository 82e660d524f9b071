"""Writers: tables by name, text folders, versions, topics and keyed stores."""
