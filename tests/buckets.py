"""A fake object store: Arrow's local file system with implicit directories and no rename support."""

import os
import sys

from pyarrow import fs
from pyspark import cloudpickle

from statharbor.sources.folders import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FakeBucket:
    def get_file_info(self, paths_or_selector):
        return fs.LocalFileSystem().get_file_info(paths_or_selector)

    def open_input_file(self, path):
        return fs.LocalFileSystem().open_input_file(path)

    def open_output_stream(self, path, compression):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        return fs.LocalFileSystem().open_output_stream(path, compression)


def bucket_folder(spark, location):
    folder = Folder(spark, location)
    folder._is_mounted, folder._is_bucket, folder._opened = (
        False,
        True,
        (_FakeBucket(), folder.uri.removeprefix("file:")),
    )
    return folder
