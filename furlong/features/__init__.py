"""Point-in-time features, computed from the data available for each runner before its race.

Each module defines the column expressions for one topic, which are used to build the training
table. It also provides one standalone query per feature family that runs on the tables in a folder.
"""
