from tabwinnow.cli import main

main()
