import subprocess
import sys

from pyspark import cloudpickle

from tillhouse.llm.language import LanguageModel
from tillhouse.llm.licences import TemplateIndex
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.vocabulary import DocumentEncoder


def test_executor_code_unpickles_without_package_installed():
    pickled_classes = cloudpickle.dumps(
        [DocumentEncoder, LanguageModel, MinHash, TemplateIndex, ToxicityModel]
    )
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled_classes, check=True
    )
